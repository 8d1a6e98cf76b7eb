"""Corpus operators against brute force, exact round trips and held-out labels, on small built rows.

All texts, pages and URLs here are made up for the tests, deliberately corrupted ones included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinestat.llm import bpe, decontamination, license_texts, licenses, main_text, near_duplicates, quality_model, quality_rules, sharding, urls, warc

ODD_TEXTS = [None, "", " ", "one", "\n\n", "a b\tc\r\nd", "é ñ 日本語 🙂", "x" * 3000, "same words again " * 400, "Ä€ <|endoftext|> don't", "All Rights  Reserved. CC-BY"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a repeated row, a row without an id, and extra columns with names used inside."""
    rows = [(i, t, 1, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "one", 1, "x"), (None, "one", 1, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, digest string")


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def test_quality_rules_match_plain_counts(spark, odd_docs):
    rows = quality_rules.rule_ledger(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for row in rows[: len(ODD_TEXTS)]:
        text = ODD_TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == expected, text[:40]


def test_rule_ablation_adds_up(spark):
    texts = ["short", " ".join(prose(1)), "same words again " * 40, "# " * 60]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string"))
    found = {r.rule: (r.rejected, r.rejected_only_by_it) for r in quality_rules.rule_ablation(ledger, "v1").collect()}
    assert found == {"too_few_words": (1, 1), "repeated_phrases": (2, 1), "many_symbols": (1, 0)}


def test_license_phrases_and_notices(spark, odd_docs):
    rows = {r.doc_id: r for r in licenses.license_report(odd_docs).collect()}
    last = rows[len(ODD_TEXTS) - 1]
    assert (last.n_words, last.n_base, last.first_word, last.last_word, last.base_labels, last.score) == (5, 2, 0, 3, "cc-by,reserved", 1.0)
    assert (rows[0].n_base, rows[0].first_word, rows[0].labels, rows[0].score) == (0, None, "", 0.0)
    text = "cc by cc by. Licensed under the GNU General Public License, version 3. general public licence"
    found = licenses.license_report(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (found.n_base, found.first_word, found.last_word, found.labels) == (3, 0, 8, "cc-by,gpl,gpl-3.0")


def test_every_key_phrase_is_a_notice(spark):
    texts = [*(t.key_phrase for t in licenses.NOTICES), "MIT License", "Distributed under the Mozilla Public License, v. 2.0"]
    expected = [*(t.label for t in licenses.NOTICES), "mit", "mpl-2.0"]
    rows = licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert all(expected[r.doc_id] in r.labels.split(",") for r in rows)


def test_notices_name_the_right_licence(spark):
    expected = {
        "GNU Affero General Public License version 3": "agpl-3.0,gpl",
        "the GNU Lesser General Public License": "gpl,lgpl",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl,gpl-2.0",
        "Mozilla Public License Version 2.0": "mpl-2.0",
        "SPDX-License-Identifier: MIT": "mit",
        "GPLv3": "gpl-3.0",
        "Distributed under the Boost Software License, Version 1.0": "bsl-1.0",
        "CC0": "cc0-1.0",
        "A public library in general needs no license version": "",
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id bigint, text string")
    assert [r.labels for r in licenses.license_report(docs).orderBy("doc_id").collect()] == list(expected.values())


def test_licence_index_finds_what_a_plain_search_finds(spark):
    rng, templates = random.Random(9), licenses.PHRASES + licenses.NOTICES
    phrases = [licenses.template_words(t.key_phrase) for t in templates]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 12)):
            phrase = rng.choice(phrases)
            words += phrase[: rng.choice((1, 2, len(phrase), len(phrase)))]
        texts.append(words)
    rows = licenses.license_report(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string"))
    for row in rows.collect():
        words = texts[row.doc_id]
        places = [(t.label, k) for t, p in zip(templates, phrases) for k in range(len(words)) if words[k : k + len(p)] == p]
        assert row.labels == ",".join(sorted({label for label, _ in places}))
        assert row.n_base == sum(label in {t.label for t in licenses.PHRASES} for label, _ in places)


def test_whole_licence_texts_are_told_apart_when_edited(spark):
    texts, rng, rows = license_texts.TEXTS, random.Random(4), []
    for label, text in texts.items():
        words = text.split()
        keys = {word for phrase in license_texts.KEY_PHRASES[label] for word in phrase.split()}
        # Made-up edits: a tenth of the words outside of key phrases replaced, and a longer holder's name.
        edited = [w if set(licenses.template_words(w)) <= keys or rng.random() > 0.1 else "changed" for w in words]
        half = words[: len(words) // 2]
        rows += [(text, label), (f"{' '.join(prose(1))} {text} {' '.join(prose(2))}", label), (" ".join(edited), label), (" ".join(half), "")]
    holder = texts["bsd-3-clause"].replace("the copyright holder nor", "the Example Institute of Technology nor")
    rows += [(holder, "bsd-3-clause"), (texts["mit"] + texts["zlib"] + texts["mit"], "mit,zlib"), (" ".join(sorted(texts["mit"].split())), ""), (None, "")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id bigint, text string")
    found = licenses.license_report(docs).orderBy("doc_id").collect()
    assert [r.whole_texts for r in found] == [label for _, label in rows]
    assert all(set(filter(None, r.whole_texts.split(","))) <= set(r.labels.split(",")) for r in found)


def test_bpe_equals_the_tokenizers_library(spark, odd_docs):
    file = bpe.default_tokenizer_file()
    reference, vocabulary = Tokenizer.from_file(file), bpe.read_vocabulary(file)
    for row in bpe.encode_documents(odd_docs, file).collect():
        text = (ODD_TEXTS[row.doc_id] if row.doc_id is not None else "one") or ""
        ids = reference.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (row.n_tokens, bytes(row.ids), row.ids_sha256) == (len(ids), packed, hashlib.sha256(packed).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    rng, codec = random.Random(4), bpe.Codec(vocabulary)
    texts = ["".join(rng.choice("ab c'sté\n日<|>x1² ") for _ in range(rng.randint(1, 200))) for _ in range(500)]
    codec.learn(texts[:400])
    for text in texts:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_leaks_are_found_whole_and_reordered(spark, odd_docs):
    item, other = [f"é{word}" for word in prose(5, 40)], prose(6, 40)
    texts = {1: prose(7) + item + prose(8), 2: prose(9) + item[20:] + prose(10, 9) + item[:20], 3: prose(11), 4: prose(12) + item[:12]}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item).upper()), (2, " ".join(other)), (3, "too short"), (4, None)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.tiles, r.coverage) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 1, 1.0), (2, 1, 2, 1.0)}
    assert {r.doc_id for r in decontamination.drop_leaking_documents(docs, benchmark).collect()} == {3, 4}
    assert decontamination.drop_leaking_documents(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def brute_force_classes(docs: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in docs.items():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        sets[i] = Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))) if words else Counter()
    label = {i: i for i in docs}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and sum((sets[a] & sets[b]).values()) >= 0.8 * sum((sets[a] | sets[b]).values()):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {i: new if c == old else c for i, c in label.items()}
    return label


def test_near_duplicate_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that a family has many blocks
    rng, base = random.Random(3), prose(20, 300)
    docs = {0: None, 1: "", 2: "Just this.", 3: "just this", 4: " ".join(base)}
    for i in range(5, 70):
        copy = list(base)
        for _ in range(rng.randint(0, 16)):
            copy[rng.randrange(len(copy))] = "changed"
        docs[i] = " ".join(copy)
    docs |= {i: " ".join(prose(i)) for i in range(70, 80)}
    rows = spark.createDataFrame(docs.items(), "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert found == brute_force_classes(docs)
    kept = near_duplicates.keep_one_of_each_class(rows.union(rows.limit(6)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    found = near_duplicates.near_duplicate_classes(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r.class_id == r.doc_id for r in found)
    kept = near_duplicates.keep_one_of_each_class(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1
    assert near_duplicates.near_duplicate_classes(odd_docs.limit(0)).count() == 0


def test_quality_model_on_held_out_labels(spark, small_dir, odd_docs):
    scores = quality_model.document_quality_scores(spark, small_dir.replace("sf0.001", "sf0.01"))
    labels = spark.read.parquet(os.path.join(small_dir.replace("sf0.001", "sf0.01"), "labels.parquet"))
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in held_out) >= 0.95 * len(held_out) > 50
    trees = quality_model.train_quality_model(odd_docs, labels.limit(0))
    assert {r.score for r in quality_model.score_documents(odd_docs, trees).collect()} == {0.5}


def test_repeated_documents_leave_room_for_the_other_label(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "MAX_TRAINING_ROWS", 30)
    monkeypatch.setattr(quality_model, "grow_trees", lambda rows, quality: quality.tolist())
    labels = spark.range(20).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality")
    docs = labels.selectExpr("doc_id", "concat('Text ', doc_id) AS text", "explode(sequence(1, if(quality = 0, 40, 1)))").drop("col")
    expected = labels.filter(~quality_model.is_held_out(labels["doc_id"])).orderBy("quality").collect()
    assert quality_model.train_quality_model(docs, labels) == [r.quality for r in expected]
    assert {r.quality for r in expected} == {0, 1}


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, odd_docs):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', int(id % 7)) AS text").unionByName(odd_docs.select("doc_id", "text"))
    rows, slots = sharding.place_on_shards(docs, 24).collect(), defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert len(rows) == docs.count() and len(slots) == 24
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 2 * min(map(len, slots.values()))


def test_every_new_shard_takes_rows_only_into_itself(spark):
    counts = range(1, 40)
    placed = [sharding.shard_of(F.col("id"), sharding.even_tree(n), n).alias(f"of_{n}") for n in counts]
    rows = []
    for first in range(0, len(placed), 8):
        rows.append(spark.range(4000).select("id", *placed[first : first + 8]).orderBy("id").toPandas().drop(columns="id"))
    shards = pd.concat(rows, axis=1)
    for n in counts:
        sizes = shards[f"of_{n}"].value_counts()
        assert set(sizes.index) == set(range(n))
        # Six standard deviations around equal sizes.
        assert (sizes - 4000 / n).abs().max() < 6 * (4000 / n) ** 0.5
        if n > 1:
            moved = shards[f"of_{n}"] != shards[f"of_{n - 1}"]
            assert (shards[f"of_{n}"][moved] == n - 1).all()


def test_a_heavier_shard_moves_rows_only_into_its_subtree(spark):
    tree = sharding.even_tree(24)
    tree[1][2][0] = 3.0
    rows = spark.range(20000).select(sharding.shard_of(F.col("id"), sharding.even_tree(24)), sharding.shard_of(F.col("id"), tree)).collect()
    assert all(new == old or new >= 12 for old, new in rows)
    assert all(new == old or new >= 20 for old, new in rows if old >= 12)
    assert 2.5 < Counter(new for _, new in rows)[20] / (20000 / 26) < 3.5


def test_url_rules_and_terms(spark):
    cases = {
        "https://WWW.example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/casino": ("a.net", "/es/casino", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "http://casinos.org/": ("casinos.org", "/", None, "allow"),
        "http://free.org/free": ("free.org", "/free", None, "allow"),
        "http://free.org/loan": ("free.org", "/loan", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id bigint, url string")
    for row in urls.judge_urls(pages).collect():
        assert tuple(row)[1:] == list(cases.values())[row.page_id]


def test_archives_round_trip_at_any_cut(spark, scratch):
    html = ["<p>" + "long enough to be stored once " * 9, None, "tiny", "\x1f\x8b\x08 not a record " * 50, "é" * 60000]
    pages = [(i, f"http://a.org/{i}" if i % 3 else None, html[i % 5]) for i in range(20)] + [(None, "u", html[0]), (0, None, html[0])]
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    archives = warc.write_archives(rows, f"file://{scratch}/archives")
    for cut in (97, 5000, 1 << 20):
        records = warc.read_archives(archives, range_bytes=cut).collect()
        assert len(records) == len(pages)
        stored = Counter(bytes(r.payload).decode() for r in records if r.record_type == "response")
        assert stored == Counter({html[0]: 2, "": 4, "tiny": 4, html[3]: 1, html[4]: 1})
        assert {r.refers_to for r in records} == {None, "<urn:page:0>", "<urn:page:3>", "<urn:page:4>"}
    assert warc.read_archives(warc.list_archives(spark, f"{scratch}/archives")).count() == len(pages)


def test_damaged_archives_raise_an_error(spark, scratch):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 300) for i in range(5)], "page_id bigint, url string, html string").coalesce(1)
    path = warc.write_archives(pages, f"file://{scratch}/archives").first().path.removeprefix("file://")
    with open(path, "rb") as file:
        data = file.read()
    third = [m.start() for m in re.finditer(re.escape(warc.MAGIC), data)][2]
    # Deliberately corrupted: the start of a record, its middle, and the end of the file.
    for name, damaged in (("start", data[:third] + b"\0" + data[third + 1 :]), ("middle", data[: third + 60] + b"\xff" * 9 + data[third + 69 :]), ("end", data[:-9])):
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "a.warc.gz"), "wb") as file:
            file.write(damaged)
        for cut in (50, 1 << 20):
            with pytest.raises(Exception, match="no whole record at byte"):
                warc.read_archives(warc.list_archives(spark, folder), range_bytes=cut).count()


def test_archived_pages_are_reported(spark, scratch):
    long = "<p>é</p>" * 20
    rows = [(3, "u", long), (1, "u", long), (2, "u", "tiny"), (4, "u", "tiny"), (5, None, None)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(spark, scratch, f"file://{scratch}/archives").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {i: (len((t or "").encode()), digest(t or ""), "response", None) for i, _, t in rows}
    assert found == expected | {3: (180, digest(long), "revisit", 1)}


def test_main_text_by_markup_and_by_neighbour(spark):
    frame = "<header>Site</header><nav><a>Home</a></nav><div>Shared line</div>{}<div class='ad box'>Buy</div><div id=comments>First!</div><footer>&copy; us"
    article = "<article><h1>Title &amp; more</h1><p>One\n two<br>three<p><b>four</b>five<script>x='</p>'</script></article>"
    pages = [
        (1, "http://a.org/x/1", frame.format(article)),
        (2, "http://a.org/x/2", frame.format("<p>Own words</p>")),
        (3, "http://a.org/x/3", frame.format("<p>Other words</p>")),
        (4, None, None),
        (5, "http://b.org/", "plain <i>text</i> &eacute;"),
    ]
    rows = main_text.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {1: "Title & more\nOne two three\nfourfive", 2: "Own words", 3: "Other words", 4: "", 5: "plain text é"}
    assert all(r.n_chars == len(r.text) for r in rows)


@pytest.mark.parametrize(
    "html, text",
    [
        ('<div class="content-sidebar-wrap"><main><p>Body</p></main><div class="sidebar">Links</div></div>', "Body"),
        ('<form id="page"><nav>Menu</nav><article><p>Body</p></article></form>', "Body"),
        ('<form id="page"><nav>Menu</nav><h1>Title</h1><p>Body</p></form>', "Title\nBody"),
        ('<article><header class="entry-header"><h1>Title</h1></header><p>Body</p></article>', "Title\nBody"),
        ('<article class="post no-sidebar"><p>Body</p></article>', "Body"),
        ('<main><article>A long body</article><div class="related-posts"><article>Teaser</article></div></main>', "A long body"),
        ('<main><p>Body</p><section id="comments"><article class="comment">So long a comment</article></section></main>', "Body"),
        ('<p>Body</p><form>Mail</form><aside><article>So long a teaser</article></aside>', "Body"),
    ],
)
def test_articles_inside_wrappers_are_kept(html, text):
    assert main_text.article_text(html, []) == text


def test_frames_are_told_by_the_nearest_pages_with_text(spark):
    page = "<div>Site</div><div>{} menu</div><p>{}</p>".format
    story = "A long story that two pages tell in the same words"
    pages = [
        # The first page of the folder is empty.
        (1, "http://a.org/news/1", None),
        *((i, f"http://a.org/news/{i}", page("News", f"News text number {i}")) for i in (2, 3, 4)),
        # Alone in its folder, below a section with its own menu.
        (5, "http://a.org/sport/ball/5", page("Sport", "Ball text number 5")),
        (6, "http://a.org/sport/swim/6", page("Sport", "Swim text number 6")),
        # Near copies beside pages with other texts.
        *((i, f"http://b.org/x/{i}", page("Main", f"{story}</p><p>Version {i}")) for i in (1, 2)),
        *((i, f"http://b.org/x/{i}", page("Main", f"Another text, which is number {i}")) for i in (3, 4, 5)),
    ]
    rows = main_text.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    texts = {r.url: r.text for r in rows}
    assert len(rows) == len(pages) and texts["http://a.org/news/1"] == ""
    assert all(texts[f"http://a.org/news/{i}"] == f"News text number {i}" for i in (2, 3, 4))
    assert texts["http://a.org/sport/ball/5"] == "Ball text number 5"
    assert texts["http://a.org/sport/swim/6"] == "Swim text number 6"
    assert all(texts[f"http://b.org/x/{i}"] == f"{story}\nVersion {i}" for i in (1, 2))


def test_lines_are_cut_by_comparison_first_and_by_markup_next(spark):
    page = "<nav><p>Home</p><p>{}</p></nav><article>Text {}</article><footer>Imprint</footer>".format
    rows = [(i, f"http://a.org/x/{i}?q", page(f"Offer {i}", i), 1) for i in range(9)]
    # A repeated row, an address seen with two pages, no address, a page alone on its host, and empty pages.
    rows += [rows[0], (9, "http://a.org/x/0?q", page("Other", 9), 1), (10, None, page("Home", 10), 1), (11, "http://b.org", page("Home", 11), 1)]
    rows += [(12, "", "", 1), (None, "http://a.org/x/", None, 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, folder int").withColumn("lines", F.lit("x"))
    found = main_text.extract_main_text(pages).collect()
    expected = [(i, f"Text {i}", 2, 1) for i in [*range(10), 0]] + [(10, "Text 10", 0, 3), (11, "Text 11", 0, 3), (12, "", 0, 0)]
    key = lambda row: (row[0] is None, row)
    assert sorted(((r.page_id, r.text, r.n_shared_lines, r.n_marked_lines) for r in found), key=key) == [*sorted(expected), (None, "", 0, 0)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_nearest_pages_can_be_joined_by_a_shuffle(spark, monkeypatch):
    rows = [(i, f"http://a.org/{i % 3}/{i}", f"<p>Menu {i % 3}</p><p>Text {i}, which is longer</p>") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    broadcast = main_text.extract_main_text(pages).collect()
    monkeypatch.setattr(main_text, "MAX_BROADCAST_BYTES", 0)
    assert sorted(main_text.extract_main_text(pages).collect()) == sorted(broadcast)
    assert {r.text for r in broadcast} == {f"Text {i}, which is longer" for i in range(30)}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = [a[i] for i in sorted(main_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(line in rest for line in found)
