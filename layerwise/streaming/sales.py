"""Streaming ingestion of raw sales files into the typed silver sales table.

Sources are folders that receive raw sales files (Parquet, all-text columns).
Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off; file sinks commit each micro-batch atomically through their
metadata log, which gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from layerwise import schemas as S
from layerwise.functions import parse_date
from layerwise.operators.cleanse import unseen_rows
from layerwise.operators.scan import DEFAULT_CHUNK_ROWS, running_max_before
from layerwise.plans import silver
from layerwise.plans.changes import upsert
from layerwise.plans.storage import Warehouse

RAW_SALES_COLUMNS = list(S.RAW_COLUMNS[S.CRM_SALES])


def raw_sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales lines from files as they land in ``source``."""
    reader = spark.readStream.schema(S.raw_schema(S.CRM_SALES))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def ingest_sales(
    spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Type and derive every arriving line and append it to ``silver.sales``; runs until caught up."""
    typed = silver.build_sales_derived(raw_sales_stream(spark, source, files_per_batch))
    target = warehouse.appendable("silver", "sales", typed.schema)
    return (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )


def read_sink(spark: SparkSession, target: str, schema) -> DataFrame:
    """Rows that a stream has committed to a folder, without the number of their batch."""
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def daily_revenue_updates(lines: DataFrame, *by: str) -> DataFrame:
    """Running lines, units and revenue per order day; every day's state is kept, so late lines count."""
    return lines.filter(F.col("order_date").isNotNull()).groupBy("order_date", *by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def track_daily_revenue(
    spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Maintain ``silver.daily_revenue``: each micro-batch upserts the days it updated."""
    lines = silver.build_sales_derived(raw_sales_stream(spark, source, files_per_batch))
    return _maintain(daily_revenue_updates(lines), warehouse, "daily_revenue", checkpoint, "order_date")


def track_daily_revenue_by_country(
    spark: SparkSession, source: str, customers: DataFrame, warehouse: Warehouse, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain ``silver.daily_revenue_by_country``: each micro-batch upserts the days and countries it updated.

    A line counts for the country its customer has when it arrives; ``customers`` holds
    each id once. Lines of unknown customers count under a NULL country.
    """
    lines = silver.build_sales_derived(raw_sales_stream(spark, source, files_per_batch))
    located = lines.join(customers.select("customer_id", "country"), "customer_id", "left")
    updates = daily_revenue_updates(located, "country")
    return _maintain(updates, warehouse, "daily_revenue_by_country", checkpoint, "order_date", "country")


def _maintain(updates: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, *key: str) -> StreamingQuery:
    """Upsert every micro-batch of updated rows into a silver table; a repeated batch changes nothing."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        if warehouse.holds("silver", table):
            batch = upsert(warehouse.table("silver", table), batch, *key)
        warehouse.replace("silver", table, batch)

    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def dedup_sales(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep one copy of every distinct raw line, however far apart copies arrive.

    The lines stored so far are all the memory that the job needs: each micro-batch adds
    those that are not among them, in a partition of its own that appears at once. A
    batch that is repeated after a failure finds its partition and changes nothing.
    ``target`` and ``checkpoint`` belong together and start empty.
    """
    schema = S.raw_schema(S.CRM_SALES)
    numbered = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        try:
            stored = spark.read.schema(numbered).parquet(target)
        except AnalysisException:  # nothing is stored yet
            stored = spark.createDataFrame([], numbered)
        if not stored.filter(F.col("batch") == batch_id).isEmpty():
            return
        new = unseen_rows(batch, stored, RAW_SALES_COLUMNS).withColumn("batch", F.lit(batch_id))
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target)

    return (
        raw_sales_stream(spark, source, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(keep_new)
        .trigger(availableNow=True)
        .start()
    )


# Days behind the latest order date seen after which an arriving line counts as late.
LATE_AFTER_DAYS = 30


def late_arrivals(positioned_sales: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Lines whose order date is more than 30 days before the latest date that arrived earlier.

    ``positioned_sales`` is raw sales with a ``row_position`` giving arrival
    order. The latest date seen so far is a chunked prefix maximum.
    """
    typed = positioned_sales.select(
        "row_position",
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_key"),
        parse_date("sls_order_dt").alias("order_date"),
    )
    scanned = running_max_before(typed, "row_position", "order_date", "max_seen_date", chunk_rows or DEFAULT_CHUNK_ROWS)
    behind = F.datediff("max_seen_date", "order_date")
    return scanned.filter(F.col("order_date").isNotNull() & (behind > LATE_AFTER_DAYS)).select(
        "order_number", "product_key", "order_date", "max_seen_date", behind.alias("days_behind")
    )
