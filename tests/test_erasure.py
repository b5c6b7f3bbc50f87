"""Erasure of inactive customers' personal data, on made-up people."""

from datetime import date

import pyarrow.parquet as pq

from layerwise import schemas as S
from layerwise.config import run_folder
from layerwise.plans import cleansing, erasure, refresh
from layerwise.plans.storage import Warehouse
from tests.conftest import rows


def test_no_stored_copy_keeps_erased_values(spark):
    def frame(table, data):
        return spark.createDataFrame(data, S.raw_schema(table))

    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    warehouse.setup()
    for table, data in {
        S.CRM_CUSTOMERS: [
            ("1", "CU1", "Gonzalo", "Old", "M", "M", "2020-01-01"), ("2", "CU2", "Bea", "Buyer", "S", "F", "2020-01-01"),
            ("3", "CU3", "Cy", "Undated", "S", "F", None), ("4", "CU4", "Gonzalo", "Past", "S", "M", None),
        ],
        S.ERP_DEMOGRAPHICS: [("1", "1980-01-01", "M"), ("az-1 ", "1980-01-01", "M"), ("2", "1990-01-01", "F")],
        S.ERP_LOCATIONS: [("1", "Peru")],
        S.CRM_SALES: [("SO1", "A", "2", "20230101", None, None, "5", "1", "5"), ("SO2", "A", "4", "20221231", None, None, "5", "1", "5"),
                      ("SO3", "A", "3", None, None, None, "5", "1", "5")],
    }.items():
        warehouse.replace("bronze", table, frame(table, data))
    cleansing.store(warehouse, "customers", cleansing.cleanse_customers(warehouse.table("bronze", S.CRM_CUSTOMERS)))
    refresh.require_refreshed(refresh.silver_refresh(warehouse))
    # A made-up earlier version of a customer who is to be forgotten.
    past = "customer_id int, customer_key string, first_name string, last_name string, gender string, marital_status string, country string, valid_from date, valid_to date"
    warehouse.replace("silver", "customer_history", spark.createDataFrame([(1, "CU1", "Gonzalo", "Older", "Male", "Single", "Peru", date(2020, 1, 1), None)], past))
    sales = rows(warehouse.table("silver", "sales"))

    result, left = erasure.erase_inactive_customers(warehouse, date(2023, 1, 1))
    got = {r.customer_id: r for r in result.collect()}
    assert {i for i, r in got.items() if r.erased} == {1, 4} and len(got) == 4 and left == []
    assert got[1][1:9] == (None, None, None, "Unknown", "Unknown", None, "Peru", date(2020, 1, 1))
    assert got[2].first_name == "Bea" and got[2].birth_date == date(1990, 1, 1)
    assert rows(warehouse.table("bronze", S.ERP_DEMOGRAPHICS)) == [("1", None, None), ("2", "1990-01-01", "F"), ("az-1 ", None, None)]
    assert rows(warehouse.table("silver", "sales")) == sales
    for layer in ("bronze", "silver"):
        root = warehouse.path(layer, "").removeprefix("file:")
        for table in (S.CRM_CUSTOMERS, "customers_accepted", "customers", "customer_history"):
            if warehouse.holds(layer, table):
                assert "Gonzalo" not in str(pq.read_table(f"{root}/{table}", partitioning=None).to_pylist())

    before = refresh.stored_table_digests(warehouse).collect()
    # A later run did not write the older versions, so it names them instead of deleting them.
    again, left = erasure.erase_inactive_customers(Warehouse(spark, warehouse.root), date(2023, 1, 1))
    assert rows(again) == rows(result.sparkSession.createDataFrame(list(got.values()), result.schema)) and left
    assert refresh.stored_table_digests(warehouse).collect() == before
