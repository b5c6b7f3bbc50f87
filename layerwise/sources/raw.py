"""Raw extracts stored as Parquet tables, one file set per table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise import schemas as S


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table, binding the declared all-text schema."""
    return spark.read.schema(S.raw_schema(table)).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def with_row_position(df: DataFrame, name: str = "row_position") -> DataFrame:
    """Add the 0-based position of each row in table order.

    ``df`` must come straight from a file scan. The position is the row's index
    inside its file plus the rows of all files that sort before it. Only the
    per-file row counts, one row per input file, are broadcast.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        rows.join(F.broadcast(offsets), "_file")
        .withColumn(name, F.col("_offset") + F.col("_row"))
        .drop("_file", "_row", "_offset")
    )


@dataclass(frozen=True)
class RawTables:
    """The six raw extracts of one load, as DataFrames."""

    customers: DataFrame
    demographics: DataFrame
    locations: DataFrame
    products: DataFrame
    categories: DataFrame
    sales: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawTables":
        """The six raw tables of a folder."""
        return cls.from_tables(lambda table: read_raw(spark, folder, table))

    @classmethod
    def from_tables(cls, load: Callable[[str], DataFrame]) -> "RawTables":
        """The six raw tables as ``load`` reads each by its name."""
        return cls(
            customers=load(S.CRM_CUSTOMERS),
            demographics=load(S.ERP_DEMOGRAPHICS),
            locations=load(S.ERP_LOCATIONS),
            products=load(S.CRM_PRODUCTS),
            categories=load(S.ERP_CATEGORIES),
            sales=load(S.CRM_SALES),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            S.CRM_CUSTOMERS: self.customers,
            S.ERP_DEMOGRAPHICS: self.demographics,
            S.ERP_LOCATIONS: self.locations,
            S.CRM_PRODUCTS: self.products,
            S.ERP_CATEGORIES: self.categories,
            S.CRM_SALES: self.sales,
        }
