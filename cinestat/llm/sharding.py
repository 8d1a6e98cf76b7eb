"""Placing documents on shards through a weighted hash tree.

A row descends from region to rack to shard. At each node every child draws a number from the
row's key, scaled by the weight below the child, and the best draw wins. Draws of children whose
weight is unchanged stay as they were, so a change of weights moves rows only into or out of the
subtrees whose weights changed.

Shards are numbered through the racks in order, and regions are planned whole. A row that draws a
planned shard which is not open yet draws again, later, among the open shards of that region. So the
next shard to open takes exactly the rows that were drawn to it, and no row moves to an older shard.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.expressions import text_or_empty
from cinestat.sources import read_table

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 3

# Blocks of a shard that are numbered apart, so that no task has to order a whole shard.
BLOCKS = 1024

Tree = list[list[list[float]]]


def even_tree(shards: int) -> Tree:
    """Weights of equal shards as ``tree[region][rack][shard]``, in as many whole regions as ``shards`` need."""
    regions = -(-shards // (SHARDS_PER_RACK * RACKS_PER_REGION))
    return [[[1.0] * SHARDS_PER_RACK for _ in range(RACKS_PER_REGION)] for _ in range(regions)]


def nested_literal(values: list) -> Column:
    return F.array(*(nested_literal(v) if isinstance(v, list) else F.lit(v) for v in values))


def draws(key: Column, weights: Column, place: Column) -> Column:
    """(draw, child) of every child of the node ``place``: exponential variables with the weights as rates."""

    def draw(weight: Column, child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, place, child), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("draw"), child.alias("child"))

    return F.transform(weights, draw)


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shard_of(key: Column, tree: Tree, open_shards: int | None = None) -> Column:
    """The shard of ``key`` in ``tree``; shards are numbered in tree order. NULL keys share one.

    With ``open_shards``, shards from that number on are planned and take no rows yet. All of them must
    belong to the last region, which must have an open shard.
    """
    racks = [[sum(rack) for rack in region] for region in tree]
    sizes = [[len(rack) for rack in region] for region in tree]
    total = sum(map(sum, sizes))
    open_shards = total if open_shards is None else open_shards
    last_region = total - sum(sizes[-1])
    if not last_region < open_shards <= total:
        raise ValueError(f"{open_shards} open shards do not end in the last region of {total} shards")
    ends = list(accumulate(size for region in sizes for size in region))
    starts = iter([0, *ends])
    first_shard = [[next(starts) for _ in region] for region in sizes]

    def in_region(region: Column) -> Column:
        def in_rack(rack: Column) -> Column:
            weights = F.get(F.get(nested_literal(tree), region), rack)
            shard = F.array_min(draws(key, weights, F.concat_ws("/", region, rack)))["child"]
            return (F.get(F.get(nested_literal(first_shard), region), rack) + shard).cast("int")

        return with_value(F.array_min(draws(key, F.get(nested_literal(racks), region), region.cast("string")))["child"], in_rack)

    regions = draws(key, nested_literal([sum(weights) for weights in racks]), F.lit("root"))
    if open_shards == total:
        return with_value(F.array_min(regions)["child"], in_region)

    # The open shards of the last region draw from the time on at which the region drew a closed one.
    weights = [weight for rack in tree[-1] for weight in rack][: open_shards - last_region]

    def again(regions: Column) -> Column:
        late = F.element_at(regions, -1)["draw"]
        shards = F.transform(
            draws(key, nested_literal(weights), F.lit(f"{len(tree) - 1}/again")),
            lambda d: F.struct((late + d["draw"]).alias("draw"), (d["child"] + len(tree)).alias("child")),
        )
        best = F.array_min(F.concat(F.slice(regions, 1, len(tree) - 1), shards))["child"]
        return with_value(best, lambda b: F.when(b < len(tree), in_region(b)).otherwise(b - len(tree) + last_region))

    def first(regions: Column) -> Column:
        shard = with_value(F.array_min(regions)["child"], in_region)
        return with_value(shard, lambda s: F.when(s < open_shards, s).otherwise(again(regions)))

    return with_value(regions, first)


def place_on_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every row of ``docs``, and its shard once there is one more.

    ``doc_id`` and the number of shards alone decide, so rows that repeat an id, or have none,
    meet on one shard. ``slot`` counts the rows of a shard from 0 without gaps. ``size`` is the
    text's UTF-8 bytes plus 8; NULL text counts as empty. Only ``doc_id`` and ``text`` are read.

    Slots are numbered inside blocks of a shard; the blocks' first slots come from their row
    counts, at most ``BLOCKS`` numbers per shard.
    """
    key = F.col("doc_id")
    text = text_or_empty(F.col("text"))
    block = F.pmod(F.xxhash64(key, F.lit("block")), F.lit(BLOCKS)).cast("int")
    where = [shard_of(key, even_tree(shards), shards).alias("shard"), block.alias("block")]
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, even_tree(shards + 1), shards + 1).alias("grown_shard"),
        *where,
    )
    counts = docs.select(*where).groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = "sum(rows) OVER (PARTITION BY shard ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    first_slots = counts.select("shard", "block", F.coalesce(F.expr(before), F.lit(0)).alias("first_slot"))
    in_block = "row_number() OVER (PARTITION BY shard, block ORDER BY doc_id, text_crc32, size) - 1"
    return (
        placed.withColumn("in_block", F.expr(in_block))
        .join(F.broadcast(first_slots), ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "law",
            "shard",
            (F.col("first_slot") + F.col("in_block")).cast("long").alias("slot"),
            "grown_shard",
        )
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard of every document of ``data_dir``."""
    return place_on_shards(read_table(spark, data_dir, "documents"), shards)
