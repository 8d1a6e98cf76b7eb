"""The whole pipeline on a small collection of made-up documents, with the expected ones known."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from cinestat.llm import bpe

WORDS = """the of and to in that it was for on with as his they at be this from have or by one had not but what all were when
we there can an your which their said if will each about how up out them then she many some so these would other into has more
her two like him see time could no make than first been its who now people my made over did down only way find use may water
long little very after words called just where most know river mountain garden window letter morning station bridge harbour""".split()


def prose(seed: int, sentences: int = 14) -> str:
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choices(WORDS, k=rng.randint(8, 14))).capitalize() + "." for _ in range(sentences))


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    """Clean documents stay; short, repetitive, bad, copied and leaking ones go. All texts are made up for the test."""
    passage = prose(1000, 4)
    docs = {i: prose(i) for i in range(60)}
    # Texts of a kind that the labels call bad, though no rule forbids it.
    bad = {100 + i: prose(500 + i).upper() for i in range(60)}
    words = docs[3].split()
    copies = {200: docs[1], 201: docs[2], 202: docs[2], 203: " ".join(words[:70] + ["changed"] + words[71:])}
    others = {300: passage, 301: "Too short.", 302: "Same words again. " * 60, 303: None, 304: ""}
    table = lambda rows, columns, name: spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/{name}.parquet")
    table([(i, text, "en", "web") for i, text in (docs | bad | copies | others).items()], "doc_id bigint, text string, lang string, source string", "documents")
    table([(i, 1) for i in docs] + [(i, 0) for i in bad], "doc_id bigint, quality int", "labels")
    table([(1, passage)], "item_id bigint, text string", "benchmark")

    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {row.doc_id for row in rows}
    groups = [{1, 200}, {2, 201, 202}, {3, 203}]
    assert all(len(kept & group) == 1 for group in groups)
    assert kept - set().union(*groups) == set(docs) - {1, 2, 3} and len(rows) == len(kept)

    tokenizer, texts = Tokenizer.from_file(bpe.default_tokenizer_file()), docs | copies
    assert all(row.n_tokens == len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids) for row in rows)
