"""Warehouse storage: layers as catalog namespaces, tables as versioned Parquet folders under one root.

A load writes the new contents to a folder of their own (every column evaluated,
so a failing cast stops the load there), validates the written rows, and then
publishes them by one appended row in the publication log, after which the catalog
table points to the new folder. Earlier versions stay as they are: a failure at any
moment leaves either the old rows or the new ones. No table is ever dropped, and
old versions go only where personal data must be erased.

The log also names the refresh or batch that published each version, so a stopped
refresh can resume, in a new session too, and a replayed batch is recognised.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerwise import schemas as S

LAYERS = ("bronze", "silver", "gold")
SINK_LOG = "_spark_metadata"  # where a streaming file sink lists its committed files

LOG_SCHEMA = T.StructType([
    T.StructField("refresh_id", T.StringType()),
    T.StructField("layer_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


class LoadFailed(RuntimeError):
    """A table load did not pass validation; the live table was left unchanged."""


def content_hash(df: DataFrame) -> DataFrame:
    """One row: row count and an order-insensitive hash of all rows.

    The hash is the sum of per-row 64-bit hashes, summed as a wide decimal so it
    never overflows; two tables with the same multiset of rows agree.
    """
    # The hash skips NULLs, so each column's NULL mark is hashed along with it.
    cells = [x for c in df.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    row_hash = F.xxhash64(*cells).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(row_hash), F.lit(0).cast("decimal(38,0)")).cast("string").alias("content_hash"),
    )


def _declared_schema(layer: str, table: str) -> T.StructType:
    if layer == "bronze":
        return S.raw_schema(table)
    return S.SILVER_TABLES[table]


@dataclass
class Warehouse:
    """A warehouse rooted at one shared folder, registered in the session catalog."""

    spark: SparkSession
    root: str
    written: set[str] = field(default_factory=set)  # version folders made through this object

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def name(self, layer: str, table: str) -> str:
        return f"{layer}.{table}"

    def _has_files(self, path: str, source: str = "parquet") -> bool:
        try:
            self.spark.read.format(source).load(path).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def _published(self) -> DataFrame:
        if not self._has_files(self._log_path()):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path())

    def _current(self, layer: str, table: str) -> str | None:
        """The folder of the version published last, or None."""
        versions = self._published().filter((F.col("layer_name") == layer) & (F.col("table_name") == table))
        version = versions.agg(F.max("version")).first()[0]
        return f"{self.path(layer, table)}/{version}" if version else None

    def holds(self, layer: str, table: str) -> bool:
        """Whether this warehouse has published rows for the table."""
        return self._current(layer, table) is not None

    def _new_version(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def register(self, layer: str, table: str, schema: T.StructType) -> None:
        """Declare a table over this warehouse's published rows, or an empty one.

        The catalog name then reads this warehouse, whichever one it read before. A table
        made by hand, whose rows the catalog itself manages, is left alone.
        """
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
        if self._by_hand(layer, table):
            return
        path = self._current(layer, table)
        if path is None:
            version = self._new_version()
            path = f"{self.path(layer, table)}/{version}"
            self.spark.createDataFrame([], schema).write.parquet(path)
            self.written.add(path)
            self.log([(None, layer, table, version, 0)])
        self._point(layer, table, path, schema)

    def _by_hand(self, layer: str, table: str) -> bool:
        name, catalog = self.name(layer, table), self.spark.catalog
        return catalog.tableExists(name) and catalog.getTable(name).tableType == "MANAGED"

    def _point(self, layer: str, table: str, path: str, schema: T.StructType) -> None:
        """Make the catalog table read the given folder."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
        name = self.name(layer, table)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)

    def _check_columns(self, name: str, rows: DataFrame) -> None:
        if self.spark.catalog.tableExists(name) and self.spark.table(name).dtypes != rows.dtypes:
            raise ValueError(f"{name} has other columns than the rows to store")

    def setup(self) -> DataFrame:
        """Create the three layers and declare the six raw and two typed tables if absent."""
        declared = []
        for table in S.RAW_TABLES:
            self.register("bronze", table, S.raw_schema(table))
            declared.append(("bronze", table, len(S.RAW_COLUMNS[table])))
        for table, schema in S.SILVER_TABLES.items():
            self.register("silver", table, schema)
            declared.append(("silver", table, len(schema.fields)))
        if self._current("silver", "sales"):
            self.register("silver", "sales", self.table("silver", "sales").schema)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS gold LOCATION '{self.root}/gold'")
        return self.spark.createDataFrame(declared, "layer_name string, table_name string, column_count int")

    def table(self, layer: str, table: str) -> DataFrame:
        """The rows this warehouse published last, or those of a table made by hand; never another warehouse's."""
        path = self._current(layer, table)
        if path:
            return self.spark.read.parquet(path)
        if self._by_hand(layer, table):
            return self.spark.table(self.name(layer, table))
        raise LookupError(f"the warehouse under {self.root} holds no {self.name(layer, table)}")

    def replace(
        self,
        layer: str,
        table: str,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        refresh_id: str | None = None,
        partition_by: str | None = None,
    ) -> int:
        """Replace a table's contents with ``rows`` after validating them.

        With ``partition_by``, each value of that column gets a folder of its own, which can
        be read alone. Returns the number of rows now stored. Raises ``LoadFailed`` (live table
        unchanged) when writing the staged copy or validating it fails.
        """
        return self.replace_all(layer, {table: rows}, {table: validate} if validate else None, refresh_id, partition_by)[table]

    def replace_all(
        self,
        layer: str,
        tables: dict[str, DataFrame],
        validate: dict[str, Callable[[DataFrame], None]] | None = None,
        refresh_id: str | None = None,
        partition_by: str | None = None,
    ) -> dict[str, int]:
        """Replace several tables of a layer together: all are written and validated before any is published.

        Returns the number of rows now stored in each.
        """
        written, published = {}, []
        for table, rows in tables.items():
            version = self._new_version()
            path = f"{self.path(layer, table)}/{version}"
            try:
                self._check_columns(self.name(layer, table), rows)
                writer = rows.write.mode("errorifexists")
                if partition_by:
                    # Gathers each value in few files, and splits a value that fills more than one.
                    writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
                writer.parquet(path)
                self.written.add(path)
                written[table] = self.spark.read.parquet(path)
                if validate and table in validate:
                    validate[table](written[table])
                published.append((refresh_id, layer, table, version, written[table].count()))
            except Exception as exc:
                raise LoadFailed(f"{layer}.{table}: {exc}") from exc
        self.log(published)
        for _, _, table, version, _ in published:
            self._point(layer, table, f"{self.path(layer, table)}/{version}", written[table].schema)
        return {table: count for _, _, table, _, count in published}

    def parts(self, layer: str, table: str, first: str) -> DataFrame:
        """All versions of a table that are parts of one whole, from the latest one published as ``first`` on."""
        versions = self._published().filter((F.col("layer_name") == layer) & (F.col("table_name") == table))
        start = versions.filter(F.col("refresh_id") == first).agg(F.max("version")).first()[0]
        if start is None:
            raise LookupError(f"{self.name(layer, table)} has no part published as {first}")
        return self.spark.read.parquet(
            *[f"{self.path(layer, table)}/{r.version}" for r in versions.filter(F.col("version") >= start).select("version").collect()]
        )

    def appendable(self, layer: str, table: str, schema: T.StructType) -> str:
        """The folder of a table that a stream alone fills, declared empty if the table is new.

        Spark's file sink keeps its own list of committed files in that folder and hides
        all others, so a table that already holds rows from a load can't be continued.
        """
        path = self._current(layer, table)
        if path is None:
            self.register(layer, table, schema)
            return self._current(layer, table)
        if not self._has_files(f"{path}/{SINK_LOG}", "text") and not self.table(layer, table).isEmpty():
            raise ValueError(f"{self.name(layer, table)} holds rows that no stream wrote")
        return path

    def remove_old_versions(self, layer: str, table: str) -> list[str]:
        """Delete the table's earlier versions that were written through this object.

        Returns the folders of earlier versions that others wrote, which stay.
        """
        current = self._current(layer, table)
        versions = self._published().filter((F.col("layer_name") == layer) & (F.col("table_name") == table))
        old = {f"{self.path(layer, table)}/{r.version}" for r in versions.select("version").distinct().collect()} - {current}
        for path in old & self.written:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
            self.written.discard(path)
        return sorted(path for path in old if self._has_files(path))

    # Publication log: one appended row per published version of a table.
    def _log_path(self) -> str:
        return f"{self.root}/_published"

    def log(self, published: list[tuple]) -> None:
        """Publish table versions in one file, so that all of them appear at once."""
        self.spark.createDataFrame(published, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path())

    def completed(self, refresh_id: str) -> set[tuple[str, str]]:
        """(layer, table) pairs already published by this refresh or batch."""
        done = self._published().filter(F.col("refresh_id") == refresh_id).select("layer_name", "table_name").distinct()
        return {(r.layer_name, r.table_name) for r in done.collect()}
