"""Finding movies by text: a word index over descriptions, and titles typed with errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.operators.aggregates import best_per_group
from cinestat.plans.common import one_row_per_movie, tables
from cinestat.plans.upkeep import title_key
from cinestat.session import materialize, new_output_dir
from cinestat.sources.sinks import write_new_parquet

QUERIES = ("stubborn twins chase a storm", "retired detective", "wedding on the island")
# BM25: how soon repeated uses of a word stop counting, and how much long descriptions are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def words_of(text: Column) -> Column:
    """All words of ``text`` in lower case: unbroken runs of Unicode letters."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1)), F.lower)


def write_word_index(movies: DataFrame, target: str) -> None:
    """Write the word index of the movies' descriptions below the new folder ``target``.

    ``postings`` has one row per word and movie with its ``uses`` and the description's ``length`` in words. It
    is sorted by word, so that a search reads only the parts of files that can hold its words; a very common
    word spreads over several files. ``totals`` is one row: the movies that have words, and their mean length.
    """
    texts = one_row_per_movie(movies, "movie_description")
    words = materialize(texts.select("movie_id", words_of(F.col("movie_description")).alias("words")).where(F.size("words") > 0))
    uses = words.select("movie_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    postings = uses.groupBy("movie_id", "length", "word").agg(F.count(F.lit(1)).alias("uses")).select("word", "movie_id", "uses", "length")
    write_new_parquet(postings.repartitionByRange("word", "movie_id").sortWithinPartitions("word", "movie_id"), f"{target}/postings")
    write_new_parquet(words.agg(F.count(F.lit(1)).alias("movies"), F.avg(F.size("words")).alias("mean_length")), f"{target}/totals")


def search_index(spark: SparkSession, index: str, queries: tuple[str, ...] | list[str], k: int) -> DataFrame:
    """``query``, ``rank``, ``movie_id`` and ``score`` of the ``k`` best movies for each query, by BM25.

    Only the postings of the queries' words are read.
    """
    asked = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
    wanted = sorted({row.word for row in asked.collect()})
    postings = spark.read.parquet(f"{index}/postings").where(F.col("word").isin(wanted))
    totals = spark.read.parquet(f"{index}/totals")
    movies, mean_length = (totals.select(c).scalar() for c in ("movies", "mean_length"))
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (movies - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    # One row per word of the queries, so it is broadcast.
    weights = asked.join(holders, "word").select("query", "word", rarity.alias("rarity"))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length
    gain = F.col("rarity") * (SATURATION + 1) * F.col("uses") / (F.col("uses") + SATURATION * length)
    scores = postings.join(F.broadcast(weights), "word").groupBy("query", "movie_id").agg(F.round(F.sum(gain), 6).alias("score"))
    order = [F.desc("score"), F.asc("movie_id")]
    best = best_per_group(scores, ["query"], order, k)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return best.select("query", rank.alias("rank"), "movie_id", "score")


def search_descriptions(
    spark: SparkSession, data_dir: str, queries: tuple[str, ...] = QUERIES, k: int = 10, index: str | None = None
) -> DataFrame:
    """The movies whose descriptions fit each query best.

    Searches the word index in the folder ``index``, or writes a new one first.
    """
    (movies,) = tables(spark, data_dir, "movies")
    if index is None:
        index = new_output_dir(spark, "word_index")
        write_word_index(movies, index)
    found = materialize(search_index(spark, index, queries, k))
    names = movies.join(F.broadcast(found.select("movie_id").distinct()), "movie_id", "left_semi").select("movie_id", "movie_name").distinct()
    return found.join(names, "movie_id").select("query", "rank", "movie_id", "movie_name", "score")


SEARCH_DESCRIPTIONS_SQL = r"""
WITH q AS (SELECT unnest(['stubborn twins chase a storm', 'retired detective', 'wedding on the island']) AS query),
     qw AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word FROM q),
     m AS (SELECT DISTINCT movie_id, movie_name, regexp_extract_all(movie_description, '\p{L}+') AS words FROM movies),
     d AS (SELECT movie_id, movie_name, words, len(words) AS l FROM m WHERE len(words) > 0),
     t AS (SELECT count(*) AS n_all, avg(l) AS a FROM d),
     p AS (SELECT movie_id, l, word, count(*) AS f FROM (SELECT movie_id, l, lower(unnest(words)) AS word FROM d) GROUP BY ALL),
     n AS (SELECT word, count(*) AS n FROM p GROUP BY word),
     s AS (SELECT query, movie_id, round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
           FROM qw JOIN p USING (word) JOIN n USING (word), t GROUP BY query, movie_id)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, movie_id) AS INTEGER) AS rank, movie_id, movie_name, score
FROM s JOIN d USING (movie_id)
QUALIFY rank <= 10
"""


def with_one_deleted(text: Column) -> Column:
    """``text`` and all texts that lack one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.left(text, i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, F.array_distinct(F.array_append(shorter, text))).otherwise(F.array(text))


def filed(df: DataFrame, column: str, reach: int) -> DataFrame:
    """``df`` with ``side`` and ``key``: the two parts of a text cut in its middle, each whole and with one loss.

    With a ``reach``, the text is also cut at up to so many characters before and after its middle.
    """
    text, middle = F.col(column), F.floor(F.length(column) / 2).cast("int")
    cuts = F.sequence(F.greatest(middle - reach, F.lit(0)), F.least(middle + reach, F.length(column)))
    rows = df.select(column, F.explode(cuts).alias("cut"))
    parts = F.create_map(F.lit("begin"), F.left(text, F.col("cut")), F.lit("end"), F.substring(text, F.col("cut") + 1, F.length(column)))
    rows = rows.select(column, F.explode(parts).alias("side", "part"))
    return rows.select(column, "side", F.explode(with_one_deleted(F.col("part"))).alias("key"))


def nearest_titles(typed: DataFrame, titles: DataFrame) -> DataFrame:
    """``typed_title``, ``title`` and ``distance``: the nearest of ``titles`` to each typed one, at most two edits away.

    Two edits leave at least one half of a title with at most one, and texts one edit apart become equal when
    each may lose a character. So a title is filed under its halves with each possible loss, and a typed one is
    looked up by its beginnings and ends of about half its length. Only titles that meet there are compared. The
    work follows the length of the titles, and no pair is missed.
    """
    met = filed(typed, "typed_title", reach=2).join(filed(titles, "title", reach=0), ["side", "key"])
    compared = met.select("typed_title", "title").distinct().withColumn("distance", F.levenshtein("typed_title", "title", 2))
    least = F.min("distance").over(Window.partitionBy("typed_title"))
    return compared.where(F.col("distance") >= 0).withColumn("least", least).where(F.col("distance") == F.col("least")).drop("least")


def mistyped(titles: DataFrame) -> DataFrame:
    """Stand-in for typing errors: each title of at least six characters without its third and fifth."""
    title = F.col("title")
    typed = F.concat(F.left(title, F.lit(2)), F.substring(title, 4, 1), F.substring(title, F.lit(6), F.length(title)))
    return titles.where(F.length(title) >= 6).select(typed.alias("typed_title")).distinct()


def match_titles_fuzzily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue titles that people mean when they type a title with errors; ties are all kept."""
    (movies,) = tables(spark, data_dir, "movies")
    titles = movies.select("movie_id", title_key(F.col("movie_name")).alias("title")).where(F.col("title") != "")
    titles = materialize(titles.groupBy("title").agg(F.count_distinct("movie_id").alias("movie_count")))
    found = nearest_titles(mistyped(titles), titles.select("title"))
    return found.join(titles, "title").select("typed_title", "title", "distance", "movie_count")
