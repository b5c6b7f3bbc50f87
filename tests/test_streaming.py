"""Streaming jobs stopped and restarted over made-up raw sales files."""

import tempfile

from layerwise import schemas as S
from layerwise.plans import silver
from layerwise.plans.storage import Warehouse
from layerwise.streaming import sales as streaming
from tests.conftest import rows

# Made-up raw sales lines, with a repeated line and a late one in the second drop.
FIRST = [
    ("SO1", "A", "1", "20240101", "20240103", "20240111", "10", "1", "10"),
    ("SO1", "A", "1", "20240101", "20240103", "20240111", "10", "1", "10"),
    ("SO2", "B", "2", "20240301", "20240302", "20240311", None, "2", "3"),
]
SECOND = [
    ("SO3", "A", "3", "20240101", "20240120", "20240111", "4", "1", "4"),
    ("SO1", "A", "1", "20240101", "20240103", "20240111", "10", "1", "10"),
    ("SO4", None, None, "0", None, None, "", None, None),
]


def land(spark, folder, data):
    spark.createDataFrame(data, S.raw_schema(S.CRM_SALES)).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_dedup_and_daily_revenue_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    source = f"{root}/landing"
    warehouse = Warehouse(spark, f"{root}/warehouse")
    for drop in (FIRST, SECOND):
        land(spark, source, drop)
        streaming.ingest_sales(spark, source, warehouse, f"{root}/ck-ingest").awaitTermination()
        streaming.dedup_sales(spark, source, f"{root}/distinct", f"{root}/ck-dedup").awaitTermination()
        streaming.track_daily_revenue(spark, source, warehouse, f"{root}/ck-daily").awaitTermination()
    everything = spark.createDataFrame(FIRST + SECOND, S.raw_schema(S.CRM_SALES))
    expected = rows(silver.build_sales_derived(everything))
    spark.catalog.refreshTable("silver.sales")
    assert rows(warehouse.table("silver", "sales")) == rows(spark.table("silver.sales")) == expected
    distinct = streaming.read_sink(spark, f"{root}/distinct", S.raw_schema(S.CRM_SALES))
    assert rows(distinct) == rows(everything.distinct())
    daily = rows(warehouse.table("silver", "daily_revenue"))
    expected = rows(streaming.daily_revenue_updates(silver.build_sales_derived(everything)))
    assert daily == expected


def test_daily_revenue_by_country_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    customers = spark.createDataFrame([(1, "Peru"), (2, None)], "customer_id int, country string")
    for drop in (FIRST, SECOND):
        land(spark, f"{root}/landing", drop)
        streaming.track_daily_revenue_by_country(
            spark, f"{root}/landing", customers, warehouse, f"{root}/checkpoint"
        ).awaitTermination()
    got = rows(warehouse.table("silver", "daily_revenue_by_country").select("order_date", "country", "lines", "revenue"))
    assert [(str(d), c, n, float(r)) for d, c, n, r in got] == [
        ("2024-01-01", None, 1, 4.0), ("2024-01-01", "Peru", 3, 30.0), ("2024-03-01", None, 1, 6.0),
    ]


def test_late_arrivals(spark):
    data = [(i, *r) for i, r in enumerate([
        ("SO1", "A", "1", "20240301", None, None, None, None, None),
        ("SO2", "A", "1", "20240215", None, None, None, None, None),
        ("SO3", "A", "1", "20240130", None, None, None, None, None),
        ("SO4", "A", "1", "bad", None, None, None, None, None),
        ("SO5", "A", "1", "20240501", None, None, None, None, None),
        ("SO6", "A", "1", "20240301", None, None, None, None, None),
    ])]
    schema = "row_position long, " + ", ".join(f"{c} string" for c in S.RAW_COLUMNS[S.CRM_SALES])
    got = [(r.order_number, r.days_behind) for r in streaming.late_arrivals(spark.createDataFrame(data, schema), 2).collect()]
    assert sorted(got) == [("SO3", 31), ("SO6", 61)]


def test_repeated_batch_adds_no_lines(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    for drop in (FIRST, SECOND):
        land(spark, f"{root}/landing", drop)
        streaming.dedup_sales(spark, f"{root}/landing", f"{root}/distinct", f"{root}/checkpoint").awaitTermination()
    kept = rows(spark.read.parquet(f"{root}/distinct"))
    # As after a failure between storing the last batch and noting it.
    streaming.dedup_sales(spark, f"{root}/landing", f"{root}/distinct", f"{root}/later-checkpoint").awaitTermination()
    assert rows(spark.read.parquet(f"{root}/distinct")) == kept and len(kept) == 4


def test_dedup_keeps_no_state(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    land(spark, f"{root}/landing", FIRST)
    query = streaming.dedup_sales(spark, f"{root}/landing", f"{root}/distinct", f"{root}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
