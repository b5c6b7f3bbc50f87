"""Runnable jobs: each takes a Spark session and the folder of raw extracts.

These are the entry points a scheduler or a notebook calls. Each one reads the
raw tables it needs from ``folder`` (``<folder>/<table>.parquet``) and returns
its result as a DataFrame; jobs that maintain stored tables write them under the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise import schemas as S
from layerwise.config import require_ansi, run_folder, write_once
from layerwise.functions import parse_int
from layerwise.operators import dependencies, sketches
from layerwise.operators.cleanse import CleanseResult
from layerwise.operators.integrity import require_unique
from layerwise.plans import (
    backlog, basket, cleansing, erasure, gold, history, identity, level_shifts, mailing, models, monthly, quality, refresh, reports,
    sequences, silver,
)
from layerwise.plans.storage import Warehouse
from layerwise.sources.raw import RawTables, read_raw, with_row_position
from layerwise.streaming.sales import late_arrivals


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_raw(spark, folder, table)


def _build_customers(spark: SparkSession, folder: str) -> DataFrame:
    require_ansi(spark)
    return silver.build_customers(
        _raw(spark, folder, S.CRM_CUSTOMERS), _raw(spark, folder, S.ERP_DEMOGRAPHICS), _raw(spark, folder, S.ERP_LOCATIONS)
    )


def _build_products(spark: SparkSession, folder: str) -> DataFrame:
    require_ansi(spark)
    return silver.build_products(_raw(spark, folder, S.CRM_PRODUCTS), _raw(spark, folder, S.ERP_CATEGORIES))


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers built once for this run, then checked and read from the written rows."""
    return require_unique(write_once(_build_customers(spark, folder), "customers"), "customer_id", "silver customers")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions built once for this run, then checked and read from the written rows."""
    return require_unique(write_once(_build_products(spark, folder), "products"), "product_id", "silver products")


def _sales_derived(spark: SparkSession, folder: str) -> DataFrame:
    return silver.build_sales_derived(_raw(spark, folder, S.CRM_SALES))


def _checked_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales lines for reports that use no customer or product attribute.

    Such a report still refuses extracts whose customers or products are broken,
    but it needs no join to them.
    """
    _customers(spark, folder)
    _products(spark, folder)
    return _sales_derived(spark, folder)


def _store(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Replace a silver table after checking its key, and return the stored rows."""
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    warehouse.replace("silver", table, rows, validate=refresh.key_check(table))
    return warehouse.table("silver", table)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store typed customers with ERP birth date and country; fails on bad casts or key violations."""
    return _store(spark, "customers", _build_customers(spark, folder))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Store typed product versions with ERP category and maintenance flag; strict and key-checked."""
    return _store(spark, "products", _build_products(spark, folder))


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store typed sales lines; unparseable values become NULL. Returns them without the derived columns."""
    return sales_derived_columns(spark, folder).select(*S.SALES_SCHEMA.names)


def sales_derived_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Store typed sales lines with days to ship, the late flag and revenue."""
    return _store(spark, "sales", _sales_derived(spark, folder))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension keyed by customer id."""
    return gold.dim_customers(_customers(spark, folder))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with version validity."""
    return gold.dim_products(_products(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact resolved to the product version valid on the order date."""
    return gold.fact_sales(_sales_derived(spark, folder), gold.dim_products(_products(spark, folder)))


# Product versions that are sent to every task, instead of moving all sales lines to them.
SENT_VERSIONS = 1_000_000


def flat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The flat reporting table: one wide row per sales line."""
    customers, products = _customers(spark, folder), _products(spark, folder)
    versions = gold.dim_products(products)
    if products.count() <= SENT_VERSIONS:
        versions = F.broadcast(versions)
    return gold.sales_flat(_sales_derived(spark, folder), gold.dim_customers(customers), versions)


def sales_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per sales line with customer and product attributes and margin."""
    return flat_sales(spark, folder)


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, units, revenue and margin by order month, country and category."""
    return gold.sales_summary(flat_sales(spark, folder))


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer volume, revenue, margin and first and last order dates."""
    return gold.customer_report(flat_sales(spark, folder))


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product-version volume, revenue, margin and first and last order dates."""
    return gold.product_report(flat_sales(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units by year, country and category with all subtotals."""
    return gold.sales_rollup(flat_sales(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, customers, orders and units per order month."""
    return reports.monthly_sales_trend(_checked_sales(spark, folder))


def running_total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with a running total and moving average price within each year."""
    return reports.running_total_sales(_checked_sales(spark, folder))


def product_yoy_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's yearly revenue against its average year and the previous year."""
    return reports.product_yoy_performance(flat_sales(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's revenue and share of the total."""
    return reports.category_share(flat_sales(spark, folder))


def product_cost_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Current products per cost band."""
    return reports.product_cost_segments(dim_products(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """VIP, Regular and New customers by spending and relationship length."""
    return reports.customer_segments(_checked_sales(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products by revenue, ties included."""
    return reports.top_products(flat_sales(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers by revenue and the ten with the fewest orders."""
    return reports.top_customers(_checked_sales(spark, folder))


def country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, customers and units by customer country."""
    return reports.country_sales(flat_sales(spark, folder))


def age_group_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and customers by age band at the order date."""
    return reports.age_group_sales(flat_sales(spark, folder))


def gender_marital_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and customers by gender and marital status."""
    return reports.gender_marital_sales(flat_sales(spark, folder))


def shipping_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Late share and days to ship per order month."""
    return reports.shipping_performance(_checked_sales(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One header row per order number."""
    return reports.order_totals(_checked_sales(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by first-order month and their activity in later months."""
    return reports.cohort_retention(_checked_sales(spark, folder))


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between consecutive order dates per customer."""
    return reports.repurchase_intervals(order_totals(spark, folder))


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Cost change between consecutive product versions."""
    return reports.product_cost_history(dim_products(spark, folder))


def first_purchase_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought in customers' first orders."""
    return reports.first_purchase_products(_checked_sales(spark, folder))


def late_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Late shipment rate per category and product line."""
    return reports.late_sales_by_product(flat_sales(spark, folder))


def customer_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per known customer with segment, age, recency and averages."""
    _products(spark, folder)
    return reports.customer_profile_report(dim_customers(spark, folder), _sales_derived(spark, folder))


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate revenue quantiles per category."""
    return reports.approx_revenue_quantiles(flat_sales(spark, folder))


def _raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.from_folder(spark, folder)


def primary_key_violations_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that would break the silver customer key."""
    return quality.primary_key_violations_customers(_raw_tables(spark, folder))


def primary_key_violations_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids that would break the silver product key."""
    return quality.primary_key_violations_products(_raw_tables(spark, folder))


def fanout_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ERP keys and whether they would fan out a CRM row."""
    return quality.fanout_keys(_raw_tables(spark, folder))


def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids of all three customer tables, normalised."""
    return quality.normalize_keys(_raw_tables(spark, folder))


def standardize_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the gender code mapping."""
    return quality.standardize_gender_audit(_raw_tables(spark, folder))


def standardize_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the marital status code mapping."""
    return quality.standardize_marital_status_audit(_raw_tables(spark, folder))


def parse_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the maintenance flag parsing."""
    return quality.parse_flag_audit(_raw_tables(spark, folder))


def cast_date_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Date texts the strict loads would reject."""
    return quality.cast_date_failures(_raw_tables(spark, folder))


def cast_decimal_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Number texts that do not parse as their target type."""
    return quality.cast_decimal_failures(_raw_tables(spark, folder))


def erp_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How well ERP rows match CRM keys, exactly and normalised."""
    return quality.erp_match_rates(_raw_tables(spark, folder))


def erp_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """ERP keys that match no CRM row."""
    return quality.erp_orphans(_raw_tables(spark, folder))


def product_category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Versions and category rows per product key."""
    return quality.product_category_coverage(_raw_tables(spark, folder))


def sales_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines pointing to unknown products or customers."""
    return quality.sales_orphans(_raw_tables(spark, folder))


def sales_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales lines with a missing, non-positive or inconsistent amount."""
    return quality.sales_amount_mismatches(_sales_derived(spark, folder))


def product_version_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions with impossible or conflicting dates."""
    return quality.product_version_anomalies(dim_products(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every raw column."""
    return quality.column_profile(_raw_tables(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct counts of every raw column."""
    return quality.approx_column_profile(_raw_tables(spark, folder))


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys and customer ids holding at least 1% of sales lines."""
    return quality.hot_keys(_raw(spark, folder, S.CRM_SALES))


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines sent more than once."""
    return quality.duplicate_sales_lines(_raw(spark, folder, S.CRM_SALES))


def country_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of country in the ERP locations."""
    return quality.country_variants(_raw_tables(spark, folder))


def customer_enrichment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers missing birth date or country, by cause."""
    _customers(spark, folder)
    return quality.customer_enrichment_gaps(_raw_tables(spark, folder))


def _cleansed(spark: SparkSession, table: str, result: CleanseResult) -> CleanseResult:
    return cleansing.store(Warehouse(spark, run_folder(spark, "warehouse")), table, result)


def cleanse_customers(spark: SparkSession, folder: str) -> DataFrame:
    """CRM customer rows accepted by the cleansing step."""
    return _cleansed(spark, "customers", cleansing.cleanse_customers(_raw(spark, folder, S.CRM_CUSTOMERS))).accepted


def cleanse_customers_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """CRM customer rows set aside by the cleansing step, with the reason."""
    return _cleansed(spark, "customers", cleansing.cleanse_customers(_raw(spark, folder, S.CRM_CUSTOMERS))).rejected


def cleanse_products(spark: SparkSession, folder: str) -> DataFrame:
    """CRM product rows accepted by the cleansing step."""
    return _cleansed(spark, "products", cleansing.cleanse_products(_raw(spark, folder, S.CRM_PRODUCTS))).accepted


def cleanse_products_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """CRM product rows set aside by the cleansing step, with the reason."""
    return _cleansed(spark, "products", cleansing.cleanse_products(_raw(spark, folder, S.CRM_PRODUCTS))).rejected


def cleanse_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines fit for reports: re-sent lines counted once, wrong amounts repaired."""
    return _cleansed(spark, "sales", cleansing.cleanse_sales(_raw(spark, folder, S.CRM_SALES))).accepted


def customer_monthly_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each buying customer's month and history up to it, free of later knowledge."""
    return reports.customer_monthly_snapshot(_sales_derived(spark, folder))


def _store_customer_history(warehouse: Warehouse, folder: str) -> DataFrame:
    """Store the customer versions of the dated extracts in the warehouse, where erasure finds them."""
    extracts = (_raw(warehouse.spark, folder, table) for table in (S.CRM_CUSTOMER_LOADS, S.ERP_LOCATION_LOADS))
    return history.apply_extracts(warehouse, *extracts)


def customer_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the versions of every customer over the dated extracts, each with its validity period."""
    return _store_customer_history(Warehouse(spark, run_folder(spark, "warehouse")), folder)


def fact_sales_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line with the customer version valid on its order date."""
    return history.sales_with_customer_version(_sales_derived(spark, folder), customer_change_history(spark, folder))


def _fresh_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A new warehouse in the shared folder with bronze filled from the extract tables."""
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    warehouse.setup()
    refresh.load_bronze_tables(warehouse, _raw_tables(spark, folder))
    return warehouse


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create the three layers and declare the eight tables if absent (run twice: same result)."""
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    warehouse.setup()
    return warehouse.setup()


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and replace the three silver tables from bronze."""
    return refresh.silver_refresh(_fresh_warehouse(spark, folder))


def cleansed_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver layer from dirty extracts, setting aside what cannot be stored."""
    return refresh.cleansed_refresh(_fresh_warehouse(spark, folder))


# Customers without any sign of activity since this day lose their personal data.
ERASE_INACTIVE_SINCE = date(2023, 1, 1)


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the personal data of long inactive customers from every stored layer."""
    warehouse = _fresh_warehouse(spark, folder)
    cleansing.store(warehouse, "customers", cleansing.cleanse_customers(warehouse.table("bronze", S.CRM_CUSTOMERS)))
    refresh.require_refreshed(refresh.silver_refresh(warehouse))
    _store_customer_history(warehouse, folder)
    return erasure.erase_inactive_customers(warehouse, ERASE_INACTIVE_SINCE)[0]


def gold_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven gold views over freshly refreshed silver tables."""
    warehouse = _fresh_warehouse(spark, folder)
    refresh.silver_refresh(warehouse)
    return refresh.publish_gold_views(warehouse)


# An example analyst statement over the gold views: revenue and margin by country and category.
EXAMPLE_STATEMENT = """
SELECT country, category, COUNT(*) AS lines, SUM(revenue) AS revenue, SUM(margin) AS margin
FROM gold_sales_flat
GROUP BY country, category
"""


def adhoc_sql(spark: SparkSession, folder: str, statement: str = EXAMPLE_STATEMENT) -> DataFrame:
    """Run a SQL statement over the stored layers and the gold views."""
    warehouse = _fresh_warehouse(spark, folder)
    refresh.silver_refresh(warehouse)
    return refresh.run_sql(warehouse, statement)


def stream_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines arriving more than 30 days behind the latest order date already seen."""
    return late_arrivals(with_row_position(_raw(spark, folder, S.CRM_SALES)))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customer identities resolved across CRM and ERP rows."""
    return identity.identity_groups(
        with_row_position(_raw(spark, folder, S.CRM_CUSTOMERS)),
        with_row_position(_raw(spark, folder, S.ERP_DEMOGRAPHICS)),
        with_row_position(_raw(spark, folder, S.ERP_LOCATIONS)),
    )


# Share of sales lines from which a product key is a heavy hitter.
HEAVY_PRODUCT_SHARE = 0.01


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys holding at least 1% of sales lines, from one bounded-memory sketch pass."""
    found = sketches.heavy_hitters(_raw(spark, folder, S.CRM_SALES), "sls_prd_key", HEAVY_PRODUCT_SHARE)
    return found.withColumnRenamed("sls_prd_key", "product_key")


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product keys bought together in at least 20 orders."""
    return basket.product_pairs(_sales_derived(spark, folder))


def late_shipment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Late-shipment probability for every sales line with a known outcome."""
    return models.late_shipment_model(flat_sales(spark, folder))


def rfm_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segments from k-means on recency, frequency and monetary value."""
    customers = _raw(spark, folder, S.CRM_CUSTOMERS).select(parse_int("cst_id").alias("customer_id"))
    return models.rfm_kmeans(_sales_derived(spark, folder), customers)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with a twelve-month forecast."""
    return models.revenue_forecast(_checked_sales(spark, folder))


def customer_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability for every customer."""
    _products(spark, folder)
    return models.customer_churn_model(_sales_derived(spark, folder), dim_customers(spark, folder))


def join_customer_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """CRM customers with their ERP demographics rows, joined on the exact raw id."""
    return silver.left_join_raw(_raw(spark, folder, S.CRM_CUSTOMERS), _raw(spark, folder, S.ERP_DEMOGRAPHICS), "cst_id", "cid")


def join_customer_location(spark: SparkSession, folder: str) -> DataFrame:
    """CRM customers with their ERP location rows, joined on the exact raw id."""
    return silver.left_join_raw(_raw(spark, folder, S.CRM_CUSTOMERS), _raw(spark, folder, S.ERP_LOCATIONS), "cst_id", "cid")


def join_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """CRM product versions with their ERP category rows, joined on the exact product key."""
    return silver.left_join_raw(_raw(spark, folder, S.CRM_PRODUCTS), _raw(spark, folder, S.ERP_CATEGORIES), "prd_key", "id")


def bad_delivery_months(spark: SparkSession, folder: str) -> DataFrame:
    """Store sales by month, and report what each product version earned in months with many late shipments."""
    stored = monthly.store_by_month(Warehouse(spark, run_folder(spark, "warehouse")), _sales_derived(spark, folder))
    return monthly.bad_month_earnings(stored, dim_products(spark, folder))


def active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Different customers of the past twelve months by country and category, from stored monthly sketches."""
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    warehouse.replace("gold", "monthly_buyers", monthly.monthly_buyers(flat_sales(spark, folder)))
    return monthly.active_customers(warehouse.table("gold", "monthly_buyers"))


def orders_in_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders and revenue ordered but not yet shipped, for every day."""
    return backlog.orders_in_transit(_sales_derived(spark, folder))


def customers_entered_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of mailing list ids that are most likely the same person."""
    return mailing.entered_twice(_raw(spark, folder, S.CRM_MAILING))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Products that many customers take up one after another."""
    return sequences.purchase_sequences(_sales_derived(spark, folder))


def daily_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady daily revenue and late lines of each category."""
    return level_shifts.daily_level_shifts(flat_sales(spark, folder))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every minimal set of raw columns that determines another column of its table."""
    tables = (S.CRM_CUSTOMERS, S.ERP_DEMOGRAPHICS, S.ERP_LOCATIONS, S.CRM_PRODUCTS, S.ERP_CATEGORIES, S.CRM_SALES)
    found = [
        (table, list(determinant), dependent)
        for table in tables
        for determinant, dependent in dependencies.minimal_dependencies(_raw(spark, folder, table))
    ]
    return spark.createDataFrame(found, "table_name string, determinant array<string>, dependent string")
