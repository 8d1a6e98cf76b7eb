"""Licence notices in texts, found through the rare words of their templates.

The index holds, for every template, the rarest words of its key phrase (highest inverse document
frequency over the templates) with their positions. A file's words are looked up there: a rare word at position
``p`` that stands at position ``q`` of a template proposes the template at ``p - q``. A proposal
counts once the template's other rare words stand at their relative positions too, and its key
phrase stands there word for word; so each place with a key phrase counts. The rest of the template
only adds to the score. Everything happens inside the row, so nothing is shuffled.

Whole licence texts are found through the rare words of the whole text. They are often edited, so a rare
word or key phrase may stand up to ``SLACK`` words away from its place, and other words may differ.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import license_texts
from cinestat.llm.expressions import let, text_or_empty
from cinestat.sources import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice: its label, its text, and the phrase in it that must stand word for word.

    ``phrase`` templates are their own key phrase; every place where one stands is counted.
    """

    label: str
    text: str
    key_phrase: str

    @property
    def is_phrase(self) -> bool:
        return self.text == self.key_phrase


PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)

# Notices as licences ask for them, names in full and in short, and SPDX identifiers.
NOTICES = (
    Template("agpl-3.0", "licensed under the gnu affero general public license version 3", "affero general public license"),
    Template("agpl-3.0", "spdx license identifier agpl 3 0", "license identifier agpl 3 0"),
    Template("agpl-3.0", "agplv3", "agplv3"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("apache-2.0", "spdx license identifier apache 2 0", "license identifier apache 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("bsd", "spdx license identifier bsd", "license identifier bsd"),
    Template("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    Template("bsl-1.0", "spdx license identifier bsl 1 0", "license identifier bsl 1 0"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc0-1.0", "released under cc0 1 0 universal", "cc0"),
    Template("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-2.0", "gnu general public license as published by the free software foundation either version 2 of the license", "gnu general public license as published by the free software foundation either version 2"),
    Template("gpl-2.0", "spdx license identifier gpl 2 0", "license identifier gpl 2 0"),
    Template("gpl-2.0", "gplv2", "gplv2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the license", "gnu general public license as published by the free software foundation either version 3"),
    Template("gpl-3.0", "spdx license identifier gpl 3 0", "license identifier gpl 3 0"),
    Template("gpl-3.0", "gplv3", "gplv3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute this software for any purpose"),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Template("lgpl", "spdx license identifier lgpl", "license identifier lgpl"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "spdx license identifier mit", "license identifier mit"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2 0"),
    Template("mpl-2.0", "spdx license identifier mpl 2 0", "license identifier mpl 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
)

# Rare words per template in the index.
RARE_WORDS = 3
# Templates start at proposal * SPAN + start; a text's words must fit below it.
SPAN = 1 << 40
INDEX = "array<struct<words: array<string>, rare: array<struct<at: int, word: string>>, key: array<string>, key_first: int>>"


# Rare words per whole licence text; over half of them must stand near their places.
RARE_WORDS_IN_TEXT = 10
SLACK = 16
TEXT_INDEX = "array<struct<label: string, rare: array<struct<at: int, size: int, phrase: string>>, keys: array<struct<at: int, size: int, phrase: string>>>>"


def template_words(text: str) -> list[str]:
    return [word for word in re.split(SEPARATORS, text.lower()) if word]


def key_phrase_place(template: Template) -> tuple[int, int]:
    """First word and number of words of the key phrase in the template's text."""
    words, key = template_words(template.text), template_words(template.key_phrase)
    return next(k for k in range(len(words)) if words[k : k + len(key)] == key), len(key)


def rare_positions(templates: tuple[Template, ...]) -> list[list[int]]:
    """Positions of the rarest words of each template's key phrase, rarest first; of a phrase, just the one.

    Rare means a high inverse document frequency over ``templates``; ties go to the longer word.
    """
    texts = [template_words(t.text) for t in templates]
    in_templates = Counter(word for words in texts for word in set(words))
    idf = {word: math.log(len(templates) / n) for word, n in in_templates.items()}
    found = []
    for template, words in zip(templates, texts):
        first, length = key_phrase_place(template)
        order = sorted(range(first, first + length), key=lambda i: (-idf[words[i]], -len(words[i]), i))
        found.append(order[: 1 if template.is_phrase else RARE_WORDS])
    return found


def proposals(words: Column, codes: dict[str, list[int]]) -> Column:
    """Codes of the templates and starts that the rare words in an array of words propose.

    ``codes`` holds, for every rare word, the codes that it would propose at place 0.
    """
    codes_of = F.from_json(F.lit(json.dumps(codes)), "map<string, array<bigint>>")
    # Most words are in no posting list.
    hits = F.filter(
        F.transform(words, lambda word, at: F.when(word.isin(*codes), F.struct(word.alias("word"), at.cast("long").alias("at")))),
        lambda hit: hit.isNotNull(),
    )
    return F.array_distinct(F.flatten(F.transform(hits, lambda hit: F.transform(F.element_at(codes_of, hit["word"]), lambda code: code + hit["at"]))))


def notices_in(words: Column, templates: tuple[Template, ...] = PHRASES + NOTICES) -> Column:
    """Notices in an array of words: array of (template number, first word, share of words equal)."""
    texts = [template_words(t.text) for t in templates]
    rare = rare_positions(templates)
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, positions in enumerate(rare):
        for position in positions:
            postings.setdefault(texts[number][position], []).append((number, position))

    # Codes are number * SPAN + (start + SPAN / 2); here for a rare word at place 0 of the text.
    codes = {word: [n * SPAN + SPAN // 2 - position for n, position in places] for word, places in postings.items()}

    def entry(number: int) -> dict:
        first, length = key_phrase_place(templates[number])
        marks = [{"at": position, "word": texts[number][position]} for position in rare[number]]
        return {"words": texts[number], "rare": marks, "key": texts[number][first : first + length], "key_first": first}

    entries = F.from_json(F.lit(json.dumps([entry(number) for number in range(len(templates))])), INDEX)

    def verified(code: Column) -> Column:
        number, start = F.shiftright(code, 40).cast("int"), (code.bitwiseAND(F.lit(SPAN - 1)) - SPAN // 2).cast("int")

        def compare(template: Column) -> Column:
            in_place = F.filter(template["rare"], lambda mark: F.get(words, start + mark["at"]) == mark["word"])
            agree = F.size(in_place) * 2 > F.size(template["rare"])
            key_start = start + template["key_first"]
            phrase = F.when(key_start >= 0, F.slice(words, key_start + 1, F.size(template["key"])) == template["key"])
            equal = F.filter(F.transform(template["words"], lambda word, at: F.get(words, start + at) == word), lambda same: same)
            share = F.size(equal) / F.size(template["words"])
            return F.when(agree & phrase, F.struct(number.alias("template"), start.alias("start"), share.alias("share")))

        return let(F.get(entries, number), compare)

    return F.filter(F.transform(proposals(words, codes), verified), lambda notice: notice.isNotNull())


def text_index(texts: dict[str, str], key_phrases: dict[str, tuple[str, ...]]) -> list[dict]:
    """Label, rarest words and key phrases of each text, with their positions.

    The text is cut into ``RARE_WORDS_IN_TEXT`` equal parts. Each gives its rarest word over all ``texts``, the
    longest of several, out of the words that stand only once in the text.
    """
    words_of = {label: template_words(text) for label, text in texts.items()}
    in_texts = Counter(word for words in words_of.values() for word in set(words))
    index = []
    for label, words in words_of.items():
        once = [(i * RARE_WORDS_IN_TEXT // len(words), word) for i, word in enumerate(words) if words.count(word) == 1]
        parts = [[word for part, word in once if part == k] for k in range(RARE_WORDS_IN_TEXT)]
        rare = [min(part, key=lambda word: (in_texts[word], -len(word), word)) for part in parts if part]
        place = lambda phrase: key_phrase_place(Template(label, texts[label], phrase))
        marks = lambda phrases: [dict(zip(("at", "size", "phrase"), (*place(phrase), phrase))) for phrase in phrases]
        index.append({"label": label, "rare": marks(rare), "keys": marks(key_phrases[label])})
    return index


def whole_texts_in(words: Column, texts: dict[str, str] = license_texts.TEXTS, key_phrases=license_texts.KEY_PHRASES) -> Column:
    """Labels of the licences whose whole text stands in an array of words, edited or not."""
    index = text_index(texts, key_phrases)
    codes: dict[str, list[int]] = {}
    for number, entry in enumerate(index):
        for mark in entry["rare"]:
            codes.setdefault(mark["phrase"], []).append(number * SPAN + SPAN // 2 - mark["at"])
    entries = F.from_json(F.lit(json.dumps(index)), TEXT_INDEX)

    def verified(code: Column) -> Column:
        number, start = F.shiftright(code, 40).cast("int"), (code.bitwiseAND(F.lit(SPAN - 1)) - SPAN // 2).cast("int")

        def stands(mark: Column) -> Column:
            first = F.greatest(start + mark["at"] - SLACK, F.lit(0))
            length = F.greatest(start + mark["at"] + mark["size"] + SLACK - first, F.lit(0))
            around = F.concat(F.lit(" "), F.array_join(F.slice(words, first + 1, length), " "), F.lit(" "))
            return around.contains(F.concat(F.lit(" "), mark["phrase"], F.lit(" ")))

        def compare(entry: Column) -> Column:
            agree = F.size(F.filter(entry["rare"], stands)) * 2 > F.size(entry["rare"])
            return F.when(agree & F.forall(entry["keys"], stands), entry["label"])

        return let(F.get(entries, number), compare)

    labels = F.transform(proposals(words, codes), verified)
    return F.array_sort(F.array_distinct(F.filter(labels, lambda label: label.isNotNull())))


def license_report(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    ``n_words`` and ``n_base`` count words and places of ``PHRASES``; ``first_word`` and
    ``last_word`` are the smallest and largest start of those places (NULL without any);
    ``base_labels`` and ``labels`` are sorted, comma-joined labels (empty without any) of the
    phrases and of all templates and whole texts; ``whole_texts`` are the labels of the latter; ``score`` is the largest share of a template's words found in
    place, 0 without a notice. NULL text counts as empty. Only ``doc_id`` and ``text`` are read.
    """
    templates = PHRASES + NOTICES
    labels = F.array(*(F.lit(t.label) for t in templates))

    def joined(notices: Column, more: Column = F.array().cast("array<string>")) -> Column:
        names = F.transform(notices, lambda n: F.get(labels, n["template"]))
        return F.array_join(F.array_sort(F.array_union(names, more)), ",")

    def report(words: Column) -> Column:
        def of(notices: Column, whole: Column) -> Column:
            return let(
                F.filter(notices, lambda n: n["template"] < len(PHRASES)),
                lambda base: F.struct(
                    F.size(words).cast("long").alias("n_words"),
                    F.size(base).cast("long").alias("n_base"),
                    F.array_min(base["start"]).cast("long").alias("first_word"),
                    F.array_max(base["start"]).cast("long").alias("last_word"),
                    joined(base).alias("base_labels"),
                    joined(notices, whole).alias("labels"),
                    F.coalesce(F.array_max(notices["share"]), F.lit(0.0)).alias("score"),
                    F.array_join(whole, ",").alias("whole_texts"),
                ),
            )

        return let(notices_in(words, templates), lambda notices: let(whole_texts_in(words), lambda whole: of(notices, whole)))

    words = F.array_remove(F.split(F.lower(text_or_empty(F.col("text"))), SEPARATORS), "")
    return docs.select("doc_id", let(words, report).alias("report")).select("doc_id", "report.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document of ``data_dir``."""
    return license_report(read_table(spark, data_dir, "documents"))
