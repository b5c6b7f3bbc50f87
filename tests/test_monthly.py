"""Sales stored by month: which folders a report reads, and merged customer sketches."""

from datetime import date

from layerwise import jobs
from layerwise.config import run_folder
from layerwise.plans import monthly
from layerwise.plans.storage import Warehouse
from tests.conftest import data_folder


def test_report_reads_bad_months_alone(spark):
    folder = data_folder("sf0.001")
    stored = monthly.store_by_month(Warehouse(spark, run_folder(spark, "warehouse")), jobs._sales_derived(spark, folder))
    assert stored.count() == jobs._sales_derived(spark, folder).count()
    assert spark.table("silver.sales_by_month").filter("order_month = '2024-03-01'").count() == stored.filter("order_month = '2024-03-01'").count()
    report = monthly.bad_month_earnings(stored, jobs.dim_products(spark, folder))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan and "SortMergeJoin [order_month" not in plan


def test_sketches_count_customers_once_over_months_and_dimensions(spark):
    def lines(customers, month, country, category):
        return spark.range(customers).selectExpr(
            "CAST(id AS int) AS customer_id", f"DATE'{month}' AS order_date", f"{country} AS country", f"{category} AS category")

    flat = lines(30_000, "2023-01-31", "'Peru'", "'Toys'").unionByName(lines(40_000, "2023-12-01", "NULL", "'Toys'")).unionByName(
        lines(3, "2024-02-29", "'Peru'", "'Toys'"))
    buyers = monthly.monthly_buyers(flat.unionByName(flat))
    got = {(r.month, r.level, r.country, r.category): r.customers for r in monthly.active_customers(buyers).collect()}
    everyone = {month: n for (month, level, _, _), n in got.items() if level == "all"}
    assert len(everyone) == 14
    for month, expected in ((date(2023, 1, 1), 30_000), (date(2023, 12, 1), 40_000), (date(2024, 1, 1), 40_000), (date(2024, 2, 1), 40_000)):
        assert abs(everyone[month] - expected) <= 0.05 * expected
    assert got[(date(2024, 2, 1), "country", "Peru", None)] == 3
    assert abs(got[(date(2024, 2, 1), "both", None, "Toys")] - 40_000) <= 2_000
