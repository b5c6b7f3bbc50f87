"""Spark jobs against independent DuckDB statements of what they return."""

import pytest

from layerwise import jobs
from layerwise.plans import duckdb_sql
from tests.conftest import data_folder
from tests.duckdb_support import canonical, duckdb_rows

ALL = sorted(duckdb_sql.all_sql())

# Queries that read the strict silver customer or product loads: on data with
# repeated keys and bad dates they must fail instead of returning rows.
STRICT = {
    "dim_customers", "dim_products", "fact_sales", "sales_flat",
    "sales_summary", "customer_report", "product_report", "sales_rollup", "monthly_sales_trend",
    "running_total_sales", "product_yoy_performance", "category_share", "product_cost_segments",
    "customer_segments", "top_products", "top_customers", "country_sales", "age_group_sales",
    "gender_marital_sales", "shipping_performance", "late_sales_by_product", "order_totals",
    "repurchase_intervals", "cohort_retention", "product_cost_history", "first_purchase_products",
    "customer_profile_report", "product_version_anomalies", "customer_enrichment_gaps", "bad_delivery_months",
}


def compare(spark, name, folder):
    got = canonical(getattr(jobs, name)(spark, folder).collect())
    sql = duckdb_sql.all_sql()[name]
    # The silver builds have tests of their own on hand-written rows.
    silver = {t: getattr(jobs, t)(spark, folder).toArrow() for t in ("silver_customers", "silver_products") if t in sql}
    expected = canonical(duckdb_rows(folder, sql, **silver))
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("name", ALL)
def test_matches_reference_sql(spark, name):
    compare(spark, name, data_folder("sf0.001"))


@pytest.mark.parametrize("name", [n for n in ALL if n not in STRICT])
def test_matches_reference_sql_on_odd_rows(spark, name):
    compare(spark, name, data_folder("odd"))


@pytest.mark.parametrize("name", ["silver_customers", "silver_products", "sales_flat"])
def test_strict_loads_fail_on_odd_rows(spark, name):
    with pytest.raises(Exception):
        getattr(jobs, name)(spark, data_folder("odd")).collect()
