"""Cleansing of sales lines and the refresh that accepts dirty extracts."""

from decimal import Decimal

from pyspark.sql import functions as F

from layerwise import jobs
from layerwise import schemas as S
from layerwise.plans import cleansing, refresh
from layerwise.plans.storage import Warehouse
from layerwise.sources.raw import RawTables
from layerwise.config import run_folder
from tests.conftest import data_folder, rows


def sales(spark, amounts):
    """Made-up raw lines from (order, amount, quantity, price)."""
    data = [(o, "A", "1", "20240101", None, None, amount, quantity, price) for o, amount, quantity, price in amounts]
    return spark.createDataFrame(data, S.raw_schema(S.CRM_SALES))


def test_sales_lines_are_judged_once(spark, monkeypatch):
    monkeypatch.setattr(cleansing, "COPIES_PER_ARRAY", 3)
    raw = sales(spark, [
        ("right", "10", "2", "5"), ("wrong", "11", "2", "-5"), ("missing", None, "2", "5"), ("zero", "0", "2", "5"),
        ("alone", "7", None, "5"), ("hopeless", "-1", None, "5"), ("free", None, "0", "5"),
        ("huge", None, "2000000000", "9999999999"),
    ] + [("again", "10", "2", None)] * 8 + [("lost", None, None, None)] * 2)
    result = cleansing.cleanse_sales(raw)
    assert rows(result.accepted.select("order_number", "sales_amount", "repaired")) == [
        ("again", Decimal(10), False), ("alone", Decimal(7), False), ("missing", Decimal(10), True),
        ("right", Decimal(10), False), ("wrong", Decimal(10), True), ("zero", Decimal(10), True),
    ]
    rejected = rows(result.rejected.groupBy("sls_ord_num", "reason").count())
    assert rejected == [("again", "resent", 7), ("free", "no_amount", 1), ("hopeless", "no_amount", 1),
                        ("huge", "no_amount", 1), ("lost", "no_amount", 1), ("lost", "resent", 1)]


def test_dirty_extracts_load_without_losing_rows(spark):
    raw = RawTables.from_folder(spark, data_folder("odd"))
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    warehouse.setup()
    refresh.load_bronze_tables(warehouse, raw)
    counts = {r.table_name: r for r in refresh.cleansed_refresh(warehouse).collect()}
    for table, source in (("customers", raw.customers), ("products", raw.products), ("sales", raw.sales)):
        assert counts[table].raw_rows == source.count() == counts[table].loaded_rows + counts[table].rejected_rows
        assert warehouse.table("bronze", f"{table}_rejected").filter(F.col("reason").isNull()).isEmpty()
    assert counts["sales"].enriched_rows is None and counts["customers"].enriched_rows > 0
    before = refresh.stored_table_digests(warehouse).collect()
    refresh.cleansed_refresh(warehouse)
    assert refresh.stored_table_digests(warehouse).collect() == before


def test_cleansing_matches_erp_rows_on_normalised_ids(spark):
    crm = spark.createDataFrame([(" 7", "CU7", "Ana", "Roy", "M", "F", "2024-01-01")], S.raw_schema(S.CRM_CUSTOMERS))
    born = spark.createDataFrame([("az-7", "1980-13-01", "F"), ("AZ-7", "1980-01-02", None)], S.raw_schema(S.ERP_DEMOGRAPHICS))
    lives = spark.createDataFrame([("LC-7 ", "Peru"), ("7", None)], S.raw_schema(S.ERP_LOCATIONS))
    stored = jobs.silver.match_customers(crm, born, lives).first()
    assert (stored.customer_id, stored.birth_date, stored.country) == (7, None, "Peru")
