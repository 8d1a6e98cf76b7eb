"""The article text of web pages, by comparison with pages of near URLs and by markup.

Pages of a site share their frame. The lines outside of the article are aligned with those of the page
that shares the longest folder path, by their longest common subsequence, and shared ones are deleted.
If they are most of the page, the two may be copies, and more pages decide. Menus and adverts that
change from page to page are left over by this and told by their markup. An element that says it is the
article is never cut, since copies of a page share their article too.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Hashable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cinestat.llm.urls import url_host, url_path
from cinestat.operators.aggregates import best_per_group
from cinestat.session import materialize
from cinestat.sources import read_table

FRAME_TAGS = {"aside", "button", "dialog", "footer", "head", "header", "iframe", "menu", "nav", "noscript", "script", "select", "style", "svg", "template", "textarea", "title"}
# Words in a class, id or role that mark a frame element.
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}

# Pages that a page is compared with at most. All pages of a folder are equally near, so a few stand for them.
NEIGHBOURS = 4
# Bytes of the folders' lines that are sent to every task; if there are more, pages and folders are shuffled.
MAX_BROADCAST_BYTES = 32 << 20

# Text is WRAPPED if only a form, or a longer name with such a word ("content-sidebar-wrap"), makes it a
# frame. CLOSED is the inside of frame tags, where no article begins.
ARTICLE, OPEN, WRAPPED, FRAME, CLOSED = "article", "open", "wrapped", "frame", "closed"


class Lines(HTMLParser):
    """Collects ``lines``: (part of the page, wrappers around it, text) of every block with text, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, str]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, str, int]] = []

    def place(self) -> tuple[str, int]:
        return self.open[-1][1:] if self.open else (OPEN, 0)

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((*self.place(), text))
        self.text.clear()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self.end_line()
        if tag in VOID_TAGS:
            self.text.append(" ")
            return
        names = {name for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()}
        words = {word for name in names for word in re.split(r"[^a-z0-9]+", name)}
        part, wrappers = self.place()
        # A heading group inside the article is its title, not the site's header.
        if part == CLOSED or tag in ("html", "body") or tag == "header" and part == ARTICLE:
            pass
        elif tag in FRAME_TAGS:
            part = CLOSED
        elif tag == "main" or tag == "article" and not names & FRAME_WORDS:
            part = ARTICLE
        elif names & FRAME_WORDS:
            part, wrappers = FRAME, wrappers + 1
        elif tag == "form" or words & FRAME_WORDS:
            part, wrappers = FRAME if part == FRAME else WRAPPED, wrappers + 1
        self.open.append((tag, part, wrappers))

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        self.text.append(data)


def page_lines(html: str) -> list[tuple[str, str]]:
    """(ARTICLE, OPEN or FRAME, text) of every block.

    Articles may stand in wrappers, but those in more wrappers than most of the article text are teasers
    of other pages. Wrapped text that is more than all other text is the page's content.
    """
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    sizes, articles = Counter(), Counter()
    for part, wrappers, text in parser.lines:
        sizes[part] += len(text)
        if part == ARTICLE:
            articles[wrappers] += len(text)
    depth = max(articles, key=articles.get, default=0)
    content = sizes[WRAPPED] > sizes[ARTICLE] + sizes[OPEN]
    kept = lambda part, wrappers: part == ARTICLE and wrappers <= depth or part == OPEN
    return [
        (part if kept(part, wrappers) else OPEN if part == WRAPPED and content else FRAME, text)
        for part, wrappers, text in parser.lines
    ]


def shared_lines(lines: list[Hashable], others: list[Hashable]) -> set[int]:
    """Places in ``lines`` of their longest common subsequence with ``others``.

    Each row of the usual table is one large number, with a bit per line of ``others`` that is 0
    where the length of the subsequence grows.
    """
    places: dict[Hashable, int] = {}
    for i, line in enumerate(others):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(others)) - 1
    rows = [full]
    for line in lines:
        both = rows[-1] & places.get(line, 0)
        rows.append(((rows[-1] + both) | (rows[-1] - both)) & full)
    found, end = set(), len(others)
    grown = lambda row, upto: upto - (row & ((1 << upto) - 1)).bit_count()
    for i in range(len(lines), 0, -1):
        if not end:
            break
        if grown(rows[i], end) > grown(rows[i - 1], end):
            found.add(i - 1)
            length = grown(rows[i], end)
            while grown(rows[i], end - 1) == length:
                end -= 1
            end -= 1
    return found


def line_digest(line: str) -> int:
    """64 bits that stand for ``line`` in comparisons."""
    return int.from_bytes(hashlib.blake2b(line.encode(), digest_size=8).digest(), "little", signed=True)


def split_page(html: str, neighbours: list[list[int]]) -> tuple[list[str], int, int]:
    """The article's lines, the number of lines that neighbours share, and that of lines cut by markup alone.

    ``neighbours`` holds the digests of lines outside of the article, the nearest page first. Without an
    article, a neighbour with most of the text outside of frame elements may be a copy. Then only lines that
    at least two and most of the ``neighbours`` have are deleted. If nothing is left, they stay.
    """
    lines = page_lines(html)
    outside = [i for i, (part, _) in enumerate(lines) if part != ARTICLE]
    digests = [line_digest(lines[i][1]) for i in outside] if neighbours else []
    shared_with = lambda other: {outside[k] for k in shared_lines(digests, other)}
    shared = shared_with(neighbours[0]) if neighbours else set()
    open_text = lambda places: sum(len(lines[i][1]) for i in places if lines[i][0] == OPEN)
    if len(outside) == len(lines) and 2 * open_text(shared) > open_text(outside):
        votes = Counter(shared)
        for other in neighbours[1:]:
            votes.update(shared_with(other))
        shared = {i for i, n in votes.items() if n > max(1, len(neighbours) / 2)}
    kept = [i for i, (part, _) in enumerate(lines) if part == ARTICLE or part == OPEN and i not in shared]
    if not kept:
        kept = [i for i in outside if lines[i][0] == OPEN]
        shared -= set(kept)
    return [lines[i][1] for i in kept], len(shared), len(lines) - len(kept) - len(shared)


def article_text(html: str, neighbours: list[list[int]]) -> str:
    return "\n".join(split_page(html, neighbours)[0])


@F.arrow_udf(ArrayType(LongType()))
def digests_outside_article(html: pa.Array) -> pa.Array:
    return pa.array([[line_digest(text) for part, text in page_lines(h) if part != ARTICLE] for h in html.to_pylist()], pa.list_(pa.int64()))


def folder_steps(url: Column) -> Column:
    """The host and the folders of ``url``, without the page's own name."""
    steps = F.split(F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", "")), "/+")
    return F.slice(steps, 1, F.greatest(F.size(steps) - 1, F.lit(1)))


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``near``, for every ``folder`` that holds pages: ``url`` and ``lines`` of the pages nearest to it.

    Pages come from the folder itself, with all below it, then from the folders above, up to the host.
    There is one more than ``NEIGHBOURS``, as a page is no neighbour of its own. Of rows that repeat a
    URL, the one with lines and the smallest ``page_id`` counts. ``pages`` has ``folder``, ``key``, ``page_id`` and ``html``.
    """
    by_hash = [F.xxhash64("other"), F.col("other")]
    lines = pages.select("folder", F.col("key").alias("other"), "page_id", digests_outside_article("html").alias("lines"))
    # Empty pages leave after the grouping: a filter before it would parse every page once more.
    worth = F.struct((F.size("lines") == 0).alias("empty"), "page_id", "lines")
    lines = lines.where("folder is not null").groupBy("folder", "other").agg(F.min(worth)["lines"].alias("lines")).where("size(lines) > 0")
    own = materialize(best_per_group(lines, ["folder"], by_hash, NEIGHBOURS + 1))

    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.concat_ws("/", F.slice(steps, 1, n)))
    offers = best_per_group(own.select(F.explode(above).alias("above"), "other", "lines"), ["above"], by_hash, NEIGHBOURS + 1)
    around = own.select("folder").distinct().select("folder", F.posexplode(above).alias("depth", "above")).join(offers, "above")
    around = around.groupBy("folder", "other").agg(F.max("depth").alias("depth"), F.first("lines").alias("lines"))
    nearest = best_per_group(around, ["folder"], [F.desc("depth"), *by_hash], NEIGHBOURS + 1)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("depth")).alias("up"), F.xxhash64("other").alias("hash"), F.col("other").alias("url"), "lines")))
    return nearest.groupBy("folder").agg(ranked.alias("near")).select("folder", F.transform("near", lambda n: F.struct(n["url"], n["lines"])).alias("near"))


def pair_by_url(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``near``, the pages nearest to its folder, for every row of ``pages``."""
    url = F.col("url").cast("string")
    keyed = pages.select(
        "page_id",
        "url",
        url.alias("key"),
        F.when(url.isNotNull(), F.concat_ws("/", folder_steps(url))).alias("folder"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    near = materialize(nearest_pages(keyed))
    line_bytes = F.aggregate("near", F.lit(0).cast("long"), lambda total, n: total + F.octet_length(n["url"]) + 8 * F.size(n["lines"]))
    total = near.agg(F.sum(line_bytes + F.octet_length("folder"))).first()[0] or 0
    near = F.broadcast(near) if total <= MAX_BROADCAST_BYTES else near.hint("merge")
    return keyed.join(near, "folder", "left").select("page_id", "url", "key", "html", "near")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars``, ``n_shared_lines`` and ``n_marked_lines`` for every row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line breaks. ``n_shared_lines`` were cut since a page of a near URL has them too, and
    ``n_marked_lines`` by markup alone. NULL html, or a page without an article, gives an empty text. A page
    with a NULL URL is judged by markup alone. Repeated rows each give a row, and no pages give no rows.
    Only ``page_id``, ``url`` and ``html`` are read.
    """

    @F.arrow_udf("text string, shared long, marked long")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, keys, near in batches:
            rows = []
            for page, key, others in zip(html, keys, near):
                neighbours = [other["lines"] for other in others.as_py() or [] if other["url"] != key.as_py()]
                lines, shared, marked = split_page(page.as_py(), neighbours[:NEIGHBOURS])
                rows.append({"text": "\n".join(lines), "shared": shared, "marked": marked})
            yield pa.array(rows, pa.struct({"text": pa.string(), "shared": pa.int64(), "marked": pa.int64()}))

    found = pair_by_url(pages).select("page_id", "url", extract("html", "key", "near").alias("found"))
    return found.select(
        "page_id",
        "url",
        "found.text",
        F.length("found.text").cast("long").alias("n_chars"),
        F.col("found.shared").alias("n_shared_lines"),
        F.col("found.marked").alias("n_marked_lines"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every page of ``data_dir``."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
