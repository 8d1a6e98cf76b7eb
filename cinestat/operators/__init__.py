"""Reusable plan pieces: size-checked broadcast, strategy joins, ranking and tagging."""

from cinestat.operators.aggregates import best_per_group, rank_desc_within, ranked_top, top_one
from cinestat.operators.joins import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    fits_broadcast,
    join_with_strategy,
    union_tagged,
)

__all__ = [
    "BROADCAST_ROW_LIMIT",
    "best_per_group",
    "broadcast_if_small",
    "fits_broadcast",
    "rank_desc_within",
    "join_with_strategy",
    "ranked_top",
    "top_one",
    "union_tagged",
]
