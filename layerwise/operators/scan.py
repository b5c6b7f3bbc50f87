"""Prefix scans over rows in arrival order, split into bounded chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk of the prefix scan: one task sorts at most this many rows.
DEFAULT_CHUNK_ROWS = 1_000_000


def running_max_before(df: DataFrame, position: str, value: str, out: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out``: the greatest non-NULL ``value`` among rows with a smaller ``position``.

    Positions are cut into chunks of ``chunk_rows``. Each chunk's maximum is a
    partial aggregate; the maxima of earlier chunks come from a window over one
    row per chunk; inside a chunk a window partitioned by the chunk gives the
    maximum of earlier rows. No task ever holds more than one chunk.
    """
    chunk = F.floor(F.col(position) / F.lit(chunk_rows)).cast("long")
    rows = df.withColumn("_chunk", chunk)
    per_chunk = rows.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier_chunks = per_chunk.select(
        "_chunk",
        F.max("_chunk_max").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before_chunk"),
    )
    within = F.max(value).over(Window.partitionBy("_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("_within", within)
        .join(F.broadcast(earlier_chunks), "_chunk", "left")
        .withColumn(out, F.greatest("_within", "_before_chunk"))
        .drop("_chunk", "_within", "_before_chunk")
    )
