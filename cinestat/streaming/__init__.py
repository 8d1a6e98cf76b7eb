"""Structured Streaming jobs over arriving ratings and raw rating lines."""

from cinestat.streaming.ratings import (
    streaming_daily_rating_counts,
    streaming_movie_rating_stats,
    streaming_rating_bursts,
    streaming_rating_lines_ingest,
)

__all__ = [
    "streaming_daily_rating_counts",
    "streaming_movie_rating_stats",
    "streaming_rating_bursts",
    "streaming_rating_lines_ingest",
]
