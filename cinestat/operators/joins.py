"""Join strategies as hints, with broadcasting only behind a size check.

``broadcast`` ships the small side whole to every task, so the large side is never shuffled;
it is used only when a bounded count proves the side small, and otherwise falls back to a
sort-merge join, which spills and so survives any size. ``shuffle_hash`` shuffles both sides by
key and builds a hash table per partition; ``merge`` shuffles and sorts both sides and merges
them. With adaptive execution on, a skewed key in a shuffled join is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.session import materialize

# Largest side, in rows, that is shipped to every task. Rows here are a few columns wide,
# so this bounds a broadcast to tens of megabytes.
BROADCAST_ROW_LIMIT = 200_000

STRATEGIES = ("auto", "broadcast", "shuffle_hash", "merge")


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts no further than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """``df`` marked for broadcast when it is provably small, else ``df`` marked for a merge join.

    At most ``max_rows + 1`` rows are computed and checkpointed once; if that is all of ``df``,
    the checkpointed rows are what gets broadcast, so a small side derived from large inputs
    (maxima, id sets) is computed once, not once for the check and again for the join.
    """
    head = materialize(df.limit(max_rows + 1))
    if head.count() <= max_rows:
        return F.broadcast(head), True
    return df.hint("merge"), False


def join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    strategy: str = "auto",
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``left`` to ``right`` with the physical strategy named by ``strategy``.

    ``auto`` leaves the choice to the optimizer and adaptive execution. ``broadcast`` ships
    ``right`` whole (after the size check); ``shuffle_hash`` and ``merge`` never broadcast.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy == "broadcast":
        right, _ = broadcast_if_small(right, max_broadcast_rows)
    elif strategy in ("shuffle_hash", "merge"):
        right = right.hint(strategy)
    return left.join(right, on, how)


def union_tagged(left: DataFrame, right: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Bag union of two differently shaped tables; rows tagged 1 (left) or 2 (right).

    Columns found on one side only are NULL on the other side's rows.
    """
    return left.withColumn(tag_col, F.lit(1)).unionByName(
        right.withColumn(tag_col, F.lit(2)), allowMissingColumns=True
    )
