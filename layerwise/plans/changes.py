"""Incremental changes to silver tables: merges, idempotent appends, upserts and history.

Every change is expressed as a set operation over whole tables (anti join plus
union, or a full outer join on the key) and written back through the validated
replace of the warehouse, so a replayed or failed change never leaves a table
half applied.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.operators.integrity import require_unique
from layerwise.plans.refresh import follow_silver
from layerwise.plans.storage import Warehouse


def merge_by_order(stored: DataFrame, batch: DataFrame, key: str = "order_number") -> DataFrame:
    """Replace every stored line of an order that the batch carries; insert the batch.

    A NULL order number matches nothing, so such stored lines stay and those of
    the batch are added; ``apply_merge`` keeps a replay from adding them again.
    """
    batch_keys = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    kept = stored.join(batch_keys, key, "left_anti")
    return kept.unionByName(batch)


def upsert(stored: DataFrame, changes: DataFrame, *key: str) -> DataFrame:
    """Overwrite stored rows whose key the changes carry and insert new keys. NULL is a key value like any other."""
    old, new = stored.alias("old"), changes.select(*key).alias("new")
    same = reduce(and_, (F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in key))
    return old.join(new, same, "left_anti").unionByName(changes)


def apply_merge(warehouse: Warehouse, table: str, batch: DataFrame, batch_id: str, key: str = "order_number") -> int:
    """Merge a batch into a stored silver table by order number, once.

    The batch id is published together with the merged rows, so a replay changes
    nothing, lines without an order number included.
    """
    if ("silver", table) in warehouse.completed(batch_id):
        return warehouse.table("silver", table).count()
    count = warehouse.replace("silver", table, merge_by_order(warehouse.table("silver", table), batch, key), refresh_id=batch_id)
    follow_silver(warehouse)
    return count


def apply_upsert(warehouse: Warehouse, table: str, changes: DataFrame, key: str) -> int:
    """Upsert changes into a stored silver table; fails, leaving it intact, on a key violation."""
    require_unique(changes, key, f"changes to silver {table}")

    def validate(staged: DataFrame) -> None:
        require_unique(staged, key, f"silver {table}")

    count = warehouse.replace("silver", table, upsert(warehouse.table("silver", table), changes, key), validate=validate)
    follow_silver(warehouse)
    return count


class BatchLog:
    """Batches already committed to an append-only table, kept beside it."""

    def __init__(self, warehouse: Warehouse, table: str):
        self.warehouse, self.path = warehouse, f"{warehouse.root}/_batches/{table}"

    def has(self, batch_id: str) -> bool:
        if not self.warehouse._has_files(self.path):
            return False
        return not self.warehouse.spark.read.parquet(self.path).filter(F.col("batch_id") == batch_id).isEmpty()

    def record(self, batch_id: str) -> None:
        spark = self.warehouse.spark
        spark.createDataFrame([(batch_id,)], "batch_id string").coalesce(1).write.mode("append").parquet(self.path)


def append_batch(warehouse: Warehouse, table: str, batch_id: str, rows: DataFrame) -> bool:
    """Append a batch exactly once; returns False when it was already committed.

    The rows go to the table's own ``batch_id`` partition with dynamic partition
    overwrite, so even a replay after a crash between writing and logging
    rewrites the same partition instead of adding rows twice.
    """
    log = BatchLog(warehouse, table)
    if log.has(batch_id):
        return False
    path = warehouse.path("silver", table)
    (
        rows.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
    log.record(batch_id)
    return True


def read_appended(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.spark.read.parquet(warehouse.path("silver", table)).drop("batch_id")


def history_merge(history: DataFrame | None, snapshot: DataFrame, key: str, load_date: str) -> DataFrame:
    """Versioned history: close versions whose attributes changed or whose key vanished.

    ``history`` has the snapshot's columns plus ``valid_from`` and ``valid_to``, which is
    NULL while a version is current. A key new to the snapshot, or with changed attributes, gets
    a version valid from ``load_date``; the version it replaces, or that of a key
    missing from the snapshot, is closed at ``load_date``. Unchanged keys keep
    their open version. Only current versions take part in the join.
    """
    attributes = [c for c in snapshot.columns if c != key]
    day = F.lit(load_date).cast("date")
    opened = snapshot.select("*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    if history is None:
        return opened
    closed_before = history.filter(F.col("valid_to").isNotNull())
    current = history.filter(F.col("valid_to").isNull()).select(F.struct(*history.columns).alias("old"))
    both = current.join(snapshot.select(F.struct(*snapshot.columns).alias("new")), F.col(f"old.{key}") == F.col(f"new.{key}"), "full_outer")
    same = F.lit(True)
    for c in attributes:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    unchanged = had & has & same
    version = lambda side, start, end: F.struct(
        *(F.col(f"{side}.{c}").alias(c) for c in snapshot.columns),
        start.alias("valid_from"), end.cast("date").alias("valid_to"),
    )
    kept = F.when(had, version("old", F.col("old.valid_from"), F.when(~unchanged, day)))
    added = F.when(has & ~unchanged, version("new", day, F.lit(None)))
    versions = both.select(F.explode(F.array_compact(F.array(kept, added))).alias("v")).select("v.*")
    return closed_before.unionByName(versions)
