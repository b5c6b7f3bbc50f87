"""Refresh jobs across layers: bronze, then silver, then the gold views.

Each step replaces one table through ``Warehouse.replace``; a refresh started
with a ``refresh_id`` logs each finished table, and running it again with the
same id redoes only the tables it had not finished. Every step is a full
refresh, so redoing a table gives the same contents as doing it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise import schemas as S
from layerwise.operators.integrity import require_unique
from layerwise.plans import bronze, cleansing, gold, silver
from layerwise.plans.storage import LoadFailed, Warehouse, content_hash
from layerwise.sources.raw import RawTables

GOLD_VIEWS = (
    "dim_customers", "dim_products", "fact_sales", "sales_flat",
    "sales_summary", "customer_report", "product_report",
)


class RefreshFailed(RuntimeError):
    """A layer failed; later layers were not refreshed."""


def load_bronze_tables(warehouse: Warehouse, raw: RawTables, refresh_id: str | None = None) -> DataFrame:
    """Fill bronze from extracts already stored as tables (instead of CSV files)."""
    loaded = [(t, warehouse.replace("bronze", t, df, refresh_id=refresh_id)) for t, df in raw.by_name().items()]
    return warehouse.spark.createDataFrame(loaded, "table_name string, row_count bigint")


def bronze_tables(warehouse: Warehouse) -> RawTables:
    """The raw extracts as this warehouse stores them."""
    return RawTables.from_tables(lambda table: warehouse.table("bronze", table))


def silver_builds(warehouse: Warehouse) -> list[tuple[str, DataFrame]]:
    """(silver table, its rows built from bronze) in load order."""
    raw = bronze_tables(warehouse)
    return [
        ("customers", silver.build_customers(raw.customers, raw.demographics, raw.locations)),
        ("products", silver.build_products(raw.products, raw.categories)),
        ("sales", silver.build_sales_derived(raw.sales)),
    ]


def key_check(table: str) -> Callable[[DataFrame], None]:
    """The validation of a silver table: its key, where it has one, is complete and unique."""
    def validate(staged: DataFrame) -> None:
        if table in S.SILVER_KEYS:
            require_unique(staged, S.SILVER_KEYS[table], f"silver {table}")

    return validate


def silver_refresh(warehouse: Warehouse, refresh_id: str | None = None) -> DataFrame:
    """Replace each silver table after its own validation; a failing one keeps its old rows."""
    done = warehouse.completed(refresh_id) if refresh_id else set()
    results = []
    for table, rows in silver_builds(warehouse):
        if ("silver", table) in done:
            results.append((table, warehouse.table("silver", table).count(), "replaced"))
            continue
        try:
            count = warehouse.replace("silver", table, rows, validate=key_check(table), refresh_id=refresh_id)
            results.append((table, count, "replaced"))
        except LoadFailed:
            previous = warehouse.table("silver", table).count() if warehouse.holds("silver", table) else 0
            results.append((table, previous, "failed"))
    follow_silver(warehouse)
    return warehouse.spark.createDataFrame(results, "table_name string, row_count bigint, status string")


def require_refreshed(counts: DataFrame) -> list:
    """The rows of a silver refresh; raises if a table kept its old contents."""
    tables = counts.collect()
    failed = [r.table_name for r in tables if r.status == "failed"]
    if failed:
        raise RefreshFailed(f"silver layer failed for {', '.join(failed)}; later steps were not run")
    return tables


def cleansed_refresh(warehouse: Warehouse) -> DataFrame:
    """Replace the silver tables from dirty extracts, whatever they hold, and count what became of their rows.

    Rows that a strict load would refuse are stored apart with the reason. Customers and
    products find their ERP rows by normalised keys. All three tables are published
    together, so a run that breaks off changes none of them.
    """
    raw = bronze_tables(warehouse)
    clean = {
        "customers": cleansing.store(warehouse, "customers", cleansing.cleanse_customers(raw.customers)),
        "products": cleansing.store(warehouse, "products", cleansing.cleanse_products(raw.products)),
        "sales": cleansing.store(warehouse, "sales", cleansing.cleanse_sales(raw.sales)),
    }
    stored = warehouse.replace_all("silver", {
        "customers": silver.match_customers(clean["customers"].accepted, raw.demographics, raw.locations),
        "products": silver.match_products(clean["products"].accepted, raw.categories),
        "sales": silver.with_derived_columns(clean["sales"].accepted.drop("repaired")),
    }, {table: key_check(table) for table in clean})
    follow_silver(warehouse)
    enriched = {
        "customers": warehouse.table("silver", "customers").filter(F.col("country").isNotNull()).count(),
        "products": warehouse.table("silver", "products").filter(F.col("category").isNotNull()).count(),
        "sales": None,
    }
    read = {"customers": raw.customers, "products": raw.products, "sales": raw.sales}
    counts = [(t, read[t].count(), stored[t], clean[t].rejected.count(), enriched[t]) for t in clean]
    return warehouse.spark.createDataFrame(
        counts, "table_name string, raw_rows long, loaded_rows long, rejected_rows long, enriched_rows long"
    )


def gold_frames(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The gold objects as lazy DataFrames over the stored silver tables."""
    customers = gold.dim_customers(warehouse.table("silver", "customers"))
    products = gold.dim_products(warehouse.table("silver", "products"))
    sales = warehouse.table("silver", "sales")
    flat = gold.sales_flat(sales, customers, products)
    return {
        "dim_customers": customers,
        "dim_products": products,
        "fact_sales": gold.fact_sales(sales, products),
        "sales_flat": flat,
        "sales_summary": gold.sales_summary(flat),
        "customer_report": gold.customer_report(flat),
        "product_report": gold.product_report(flat),
    }


def define_gold_views(warehouse: Warehouse) -> list[str]:
    """Register the ``gold_<name>`` views over the silver rows published last; returns their names."""
    for name, frame in gold_frames(warehouse).items():
        frame.createOrReplaceTempView(f"gold_{name}")
    return [f"gold_{name}" for name in GOLD_VIEWS]


def follow_silver(warehouse: Warehouse) -> None:
    """Let existing gold views read newly published silver rows; called after every change to silver."""
    complete = all(warehouse.holds("silver", table) for table in ("customers", "products", "sales"))
    if complete and warehouse.spark.catalog.tableExists("gold_sales_flat"):
        define_gold_views(warehouse)


def publish_gold_views(warehouse: Warehouse) -> DataFrame:
    """Register the gold views and count their rows."""
    counts = [(view, warehouse.spark.table(view).count()) for view in define_gold_views(warehouse)]
    return warehouse.spark.createDataFrame(counts, "view_name string, row_count bigint")


def warehouse_refresh(
    warehouse: Warehouse, exports: str, refresh_id: str | None = None, single_line: frozenset[str] = frozenset()
) -> DataFrame:
    """Load bronze from CSV, refresh silver, publish gold, stopping at the first failed layer.

    ``single_line`` names tables whose exports hold no quoted line breaks, so that large files split.
    """
    warehouse.setup()
    done = warehouse.completed(refresh_id) if refresh_id else set()
    objects = []
    try:
        bronze_counts = bronze.load_all(warehouse, exports, refresh_id=refresh_id, skip=done, single_line=single_line)
    except LoadFailed as exc:
        raise RefreshFailed(f"bronze layer failed: {exc}") from exc
    objects += [("bronze", r.table_name, r.row_count) for r in bronze_counts.collect()]
    silver_counts = require_refreshed(silver_refresh(warehouse, refresh_id))
    objects += [("silver", r.table_name, r.row_count) for r in silver_counts]
    objects += [("gold", r.view_name, r.row_count) for r in publish_gold_views(warehouse).collect()]
    return warehouse.spark.createDataFrame(objects, "layer_name string, object_name string, row_count bigint")


def stored_table_digests(warehouse: Warehouse) -> DataFrame:
    """Row count and content hash of every stored bronze and silver table."""
    digests = []
    for layer, tables in (("bronze", S.RAW_TABLES), ("silver", ("customers", "products", "sales"))):
        for table in tables:
            if warehouse.holds(layer, table):
                d = content_hash(warehouse.table(layer, table)).first()
                digests.append((table, d.row_count, d.content_hash))
    return warehouse.spark.createDataFrame(digests, "table_name string, row_count bigint, content_hash string")


def resume_refresh(warehouse: Warehouse, exports: str, refresh_id: str) -> DataFrame:
    """Rerun a stopped refresh under the same id and report every stored table's digest."""
    warehouse_refresh(warehouse, exports, refresh_id)
    return stored_table_digests(warehouse)


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement over the stored layers and the gold views."""
    define_gold_views(warehouse)
    return warehouse.spark.sql(statement)


__all__ = [
    "GOLD_VIEWS", "RefreshFailed", "gold_frames", "load_bronze_tables", "publish_gold_views",
    "resume_refresh", "run_sql", "silver_refresh", "stored_table_digests", "warehouse_refresh",
]
