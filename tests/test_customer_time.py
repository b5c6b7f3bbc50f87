"""Customer versions over dated extracts and monthly snapshots, on made-up rows and against brute force."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from layerwise import jobs
from layerwise import schemas as S
from layerwise.config import run_folder
from layerwise.plans import history, silver
from layerwise.plans.storage import Warehouse
from tests.conftest import data_folder, rows


def extracts(spark, crm, erp):
    """Made-up dated extracts: crm rows are (date, id, last name, marital status, created), erp rows (date, id, country)."""
    full = [(d, i, "CU1", "Ana", name, status, "F", created) for d, i, name, status, created in crm]
    return (spark.createDataFrame(full, S.raw_schema(S.CRM_CUSTOMER_LOADS)),
            spark.createDataFrame(erp, S.raw_schema(S.ERP_LOCATION_LOADS)))


JULY, AUGUST, SEPTEMBER = date(2025, 7, 1), date(2025, 8, 1), date(2025, 9, 1)


def test_versions_open_close_and_return(spark):
    crm, erp = extracts(spark, [
        ("2025-07-01", "1", "Roy", "S", "2020-01-01"),
        ("2025-08-01", "1", " Roy ", "s", "2020-01-01"),  # only padding and case differ
        ("2025-09-01", "1", "Roy", "M", "2020-01-01"),
        ("2025-09-01", "1", "Roy", "S", "2019-01-01"),  # sent twice: the later created row counts
        ("2025-07-01", "2", "Lee", "S", "2020-01-01"),  # missing in August, back in September
        ("2025-09-01", "2", "Lee", "S", "2020-01-01"),
        ("2025-07-01", "3", None, None, None),
        ("2025-07-01", "n/a", "Nobody", "S", None),
        ("2025-07-01", None, "Nobody", "S", None),
    ], [("2025-07-01", "1", "France"), ("2025-08-01", "1", "France"), ("2025-09-01", "1", "France"), ("2025-09-01", "1", None)])
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    history.apply_extracts(warehouse, crm.filter("load_dt = '2025-07-01'"), erp)
    versions = history.apply_extracts(warehouse, crm, erp)
    assert rows(history.apply_extracts(warehouse, crm, erp)) == rows(versions)  # a repeated extract changes nothing
    with pytest.raises(ValueError):
        history.apply_extracts(warehouse, crm.filter("cst_id = '1'").withColumn("load_dt", F.lit("2025-06-01")), erp)
    got = rows(versions.select("customer_id", "marital_status", "country", "valid_from", "valid_to"))
    assert sorted(got, key=lambda r: (r[0], r[3])) == [
        (1, "Single", "France", JULY, SEPTEMBER),
        (1, "Married", "France", SEPTEMBER, None),
        (2, "Single", None, JULY, AUGUST),
        (2, "Single", None, SEPTEMBER, None),
        (3, "Unknown", None, JULY, AUGUST),
    ]
    sales = [(f"SO{i}", "A", c, d, None, None, "5", "1", "5") for i, (c, d) in enumerate([
        ("1", "20200101"), ("1", "20250901"), ("1", None), ("2", "20250815"), ("3", None), ("9", "20250701"), (None, None),
    ])]
    lines = silver.build_sales_derived(spark.createDataFrame(sales, S.raw_schema(S.CRM_SALES)))
    seen = history.sales_with_customer_version(lines, versions)
    assert rows(seen.select("order_number", "version_from", "marital_status")) == [
        ("SO0", JULY, "Single"), ("SO1", SEPTEMBER, "Married"), ("SO2", SEPTEMBER, "Married"),
        ("SO3", None, None), ("SO4", None, None), ("SO5", None, None), ("SO6", None, None),
    ]


def test_every_line_meets_one_version(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_folder(scale)
        lines = jobs._sales_derived(spark, folder)
        fact = jobs.fact_sales_customer_history(spark, folder)
        kept = ["order_number", "product_key", "customer_id", "order_date", "quantity", "revenue"]
        assert rows(fact.select(kept)) == rows(lines.select(kept))


def test_monthly_snapshot_equals_brute_force(spark):
    folder = data_folder("odd")
    lines = defaultdict(list)
    for r in jobs._sales_derived(spark, folder).collect():
        if r.customer_id is not None and r.order_date is not None:
            lines[r.customer_id].append((r.order_date.year * 12 + r.order_date.month - 1, r.order_number, r.revenue or 0))
    latest = max(m for group in lines.values() for m, _, _ in group)
    expected = set()
    for customer, group in lines.items():
        by_month = defaultdict(list)
        for m, order, revenue in group:
            by_month[m].append((order, revenue))
        seen, total, last = set(), 0, None
        for month in range(min(by_month), latest + 1):
            now = by_month.get(month, [])
            orders, revenue = {o for o, _ in now if o is not None}, sum(r for _, r in now)
            seen, total, last = seen | orders, total + revenue, month if now else last
            expected.add((customer, date(month // 12, month % 12 + 1, 1), len(orders), revenue, len(seen), total, month - last))
    got = [tuple(r) for r in jobs.customer_monthly_snapshot(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected
