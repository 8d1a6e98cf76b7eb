"""File sinks: new Parquet tables, and single-file text or CSV exports of small results.

Single-file exports repartition to one task only at the very end, so all upstream work stays
parallel; they suit results whose size is bounded by the number of groups, not the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as an unpartitioned Parquet table; fail if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)


def write_single_text(df: DataFrame, text: Column, order_by: list[str], path: str) -> None:
    """Write one text file, one line per row rendered by ``text``, ordered by ``order_by``."""
    (
        df.select(*order_by, text.alias("value"))
        .repartition(1)
        .sortWithinPartitions(*order_by)
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )


def write_single_csv(df: DataFrame, order_by: list[str], path: str, header: bool = False) -> None:
    """Write one headerless (by default) CSV file holding ``df`` ordered by ``order_by``."""
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("errorifexists")
        .option("header", str(header).lower())
        .csv(path)
    )
