"""Orders reported while they wait: a stream of order and shipment events, watched for due dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerwise.plans.storage import Warehouse

EVENT_SCHEMA = "event string, event_date date, order_number string, order_date date, due_date date"


def sales_events(sales: DataFrame) -> DataFrame:
    """An 'ordered' event for every typed sales line, and a 'shipped' one once it has a ship date."""
    line = ("order_number", "order_date", "due_date")
    known = sales.filter(F.col("order_number").isNotNull() & F.col("order_date").isNotNull() & F.col("due_date").isNotNull())
    ordered = known.select(F.lit("ordered").alias("event"), F.col("order_date").alias("event_date"), *line)
    shipped = known.filter(F.col("ship_date").isNotNull())
    return ordered.unionByName(shipped.select(F.lit("shipped").alias("event"), F.col("ship_date").alias("event_date"), *line))


def overdue_orders(events: DataFrame) -> DataFrame:
    """Orders with lines still unshipped when their due date ends, from events in date order.

    Every order waits in a session that ends with its due date: each event's gap reaches
    exactly that far, and events after the due date open none. The first event of a later
    day moves the watermark past that end; Spark then reports the order and forgets it.
    """
    timed = events.withColumn("event_time", F.col("event_date").cast("timestamp")).withWatermark("event_time", "0 seconds")
    until_due = F.concat(F.datediff("due_date", F.to_date("event_time")) + 1, F.lit(" days"))
    # A line ordered after its due date counts for nothing, yet its events still tell the date.
    opened = F.when(F.col("order_date") > F.col("due_date"), 0).when(F.col("event") == "ordered", 1).otherwise(-1)
    waiting = timed.groupBy("order_number", "due_date", F.session_window("event_time", until_due)).agg(F.sum(opened).alias("open_lines"))
    return waiting.filter(F.col("open_lines") > 0).select("order_number", "due_date", "open_lines")


def report_overdue(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str) -> StreamingQuery:
    """Append orders to ``gold.overdue_orders`` as they become overdue; runs until caught up with ``source``."""
    found = overdue_orders(spark.readStream.schema(EVENT_SCHEMA).parquet(source))
    target = warehouse.appendable("gold", "overdue_orders", found.schema)
    return (
        found.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
