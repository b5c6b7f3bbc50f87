"""Warehouse setup, validated replacement, bronze reloads, refresh and change jobs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from layerwise import schemas as S
from layerwise.plans import changes, refresh, silver
from layerwise.plans.storage import Warehouse, content_hash
from layerwise.sources.raw import RawTables
from tests.conftest import data_folder, rows


def new_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))


def write_csv(path, header, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(header + "\n" + "".join(line + "\n" for line in lines))


def test_setup_is_repeatable_and_leaves_rows(spark):
    warehouse = new_warehouse(spark)
    first = rows(warehouse.setup())
    assert len(first) == 8
    assert ("silver", "products", 10) in first and ("bronze", S.CRM_SALES, 9) in first
    warehouse.replace("bronze", S.ERP_LOCATIONS, spark.createDataFrame([("1", "DE")], S.raw_schema(S.ERP_LOCATIONS)))
    assert rows(warehouse.setup()) == first
    assert rows(warehouse.table("bronze", S.ERP_LOCATIONS)) == [("1", "DE")]
    assert {r.namespace for r in spark.sql("SHOW NAMESPACES").collect()} >= {"bronze", "silver", "gold"}


def test_setup_leaves_a_managed_table_and_its_rows(spark):
    warehouse = new_warehouse(spark)
    warehouse.setup()
    spark.sql("CREATE TABLE bronze.kept_by_hand (a INT) USING parquet")
    spark.sql("INSERT INTO bronze.kept_by_hand VALUES (1)")
    warehouse.register("bronze", "kept_by_hand", spark.table("bronze.kept_by_hand").schema)
    assert rows(spark.table("bronze.kept_by_hand")) == [(1,)]


def test_failure_while_publishing_keeps_the_old_rows(spark, monkeypatch):
    warehouse = new_warehouse(spark)
    warehouse.replace("silver", "things", spark.createDataFrame([(1, "a")], "id int, v string"))

    def crash(*args):
        raise OSError("made-up crash before the log is written")

    monkeypatch.setattr(warehouse, "log", crash)
    with pytest.raises(OSError):
        warehouse.replace("silver", "things", spark.createDataFrame([(2, "b")], "id int, v string"))
    assert rows(warehouse.table("silver", "things")) == rows(spark.table("silver.things")) == [(1, "a")]


def test_published_rows_are_found_in_a_new_session(spark):
    warehouse = new_warehouse(spark)
    warehouse.replace("silver", "sales_copy", spark.createDataFrame([(1, "a")], "id int, v string"), refresh_id="r1")
    again = Warehouse(spark.newSession(), warehouse.root)
    assert again.completed("r1") == {("silver", "sales_copy")}
    assert rows(again.table("silver", "sales_copy")) == [(1, "a")]


def test_two_warehouses_in_one_session_keep_apart(spark):
    first, second = new_warehouse(spark), new_warehouse(spark)
    first.setup()
    refresh.load_bronze_tables(first, RawTables.from_folder(spark, data_folder("sf0.001")))
    second.setup()
    assert {tuple(r) for r in refresh.silver_refresh(second).collect()} == {(t, 0, "replaced") for t in ("customers", "products", "sales")}
    assert spark.table(f"bronze.{S.CRM_PRODUCTS}").isEmpty()  # catalog names follow the latest setup
    assert {r.row_count > 0 for r in refresh.silver_refresh(first).collect()} == {True}
    with pytest.raises(LookupError):
        second.table("silver", "never_stored")


def test_a_stream_does_not_continue_loaded_rows(spark):
    warehouse = new_warehouse(spark)
    one = spark.createDataFrame([(1,)], "id int")
    assert warehouse.appendable("silver", "streamed", one.schema) == warehouse.appendable("silver", "streamed", one.schema)
    warehouse.replace("silver", "loaded", one)
    with pytest.raises(ValueError):
        warehouse.appendable("silver", "loaded", one.schema)


def test_content_hash_tells_null_places_apart(spark):
    hashes = {content_hash(spark.createDataFrame([row], "a string, b string")).first().content_hash for row in (("Ana", None), (None, "Ana"))}
    assert len(hashes) == 2


def test_silver_refresh_keeps_failing_entity(spark):
    warehouse = new_warehouse(spark)
    warehouse.setup()
    raw = RawTables.from_folder(spark, data_folder("sf0.001"))
    refresh.load_bronze_tables(warehouse, raw)
    first = {r.table_name: (r.row_count, r.status) for r in refresh.silver_refresh(warehouse).collect()}
    assert first == {"customers": (raw.customers.count(), "replaced"), "products": (raw.products.count(), "replaced"),
                     "sales": (raw.sales.count(), "replaced")}
    before = rows(warehouse.table("silver", "customers"))
    # Made-up bad row: a repeated customer id breaks the key.
    duplicate = raw.customers.limit(1)
    warehouse.replace("bronze", S.CRM_CUSTOMERS, raw.customers.unionByName(duplicate))
    second = {r.table_name: r.status for r in refresh.silver_refresh(warehouse).collect()}
    assert second == {"customers": "failed", "products": "replaced", "sales": "replaced"}
    assert rows(warehouse.table("silver", "customers")) == before


def test_gold_views_follow_silver(spark):
    warehouse = new_warehouse(spark)
    warehouse.setup()
    raw = RawTables.from_folder(spark, data_folder("sf0.001"))
    refresh.load_bronze_tables(warehouse, raw)
    refresh.silver_refresh(warehouse)
    counts = {r.view_name: r.row_count for r in refresh.publish_gold_views(warehouse).collect()}
    assert counts["gold_fact_sales"] == counts["gold_sales_flat"] == raw.sales.count()
    fewer = raw.sales.limit(10)
    warehouse.replace("bronze", S.CRM_SALES, fewer)
    refresh.silver_refresh(warehouse)
    assert spark.table("gold_fact_sales").count() == 10
    summary = spark.table("gold_sales_summary").agg(F.sum("lines")).first()[0]
    assert summary == 10
    warehouse.replace("bronze", S.CRM_SALES, raw.sales.limit(7))
    refresh.silver_refresh(warehouse)
    counted = refresh.run_sql(warehouse, "SELECT COUNT(*) FROM gold_sales_flat UNION ALL SELECT SUM(lines) FROM gold_sales_summary")
    assert [r[0] for r in counted.collect()] == [7, 7]
    assert all(spark.table(f"gold_{name}").count() for name in refresh.GOLD_VIEWS)


def test_merge_by_order_is_idempotent(spark):
    stored = silver.build_sales(spark.createDataFrame([
        ("SO1", "A", "1", None, None, None, "1", "1", "1"),
        ("SO1", "B", "1", None, None, None, "2", "1", "2"),
        ("SO2", "A", "2", None, None, None, "3", "1", "3"),
        (None, "Z", "3", None, None, None, "4", "1", "4"),
    ], S.raw_schema(S.CRM_SALES)))
    batch = silver.build_sales(spark.createDataFrame([
        ("SO1", "C", "1", None, None, None, "5", "1", "5"),
        ("SO3", "A", "4", None, None, None, "6", "1", "6"),
        (None, "Y", "5", None, None, None, "7", "1", "7"),
    ], S.raw_schema(S.CRM_SALES)))
    warehouse = new_warehouse(spark)
    warehouse.replace("silver", "merged_lines", stored)
    for _ in range(2):
        changes.apply_merge(warehouse, "merged_lines", batch, "b1")
        assert sorted((r.order_number or "", r.product_key) for r in warehouse.table("silver", "merged_lines").collect()) == [
            ("", "Y"), ("", "Z"), ("SO1", "C"), ("SO2", "A"), ("SO3", "A")]


def test_append_batch_lands_once(spark):
    warehouse = new_warehouse(spark)
    lines = spark.createDataFrame([("a", 1), ("a", 1)], "k string, v int")
    assert changes.append_batch(warehouse, "lines", "b1", lines)
    assert not changes.append_batch(warehouse, "lines", "b1", lines)
    assert changes.append_batch(warehouse, "lines", "b2", lines.limit(1))
    assert changes.read_appended(warehouse, "lines").count() == 3


def test_upsert_updates_inserts_and_validates(spark):
    warehouse = new_warehouse(spark)
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    warehouse.replace("silver", "things", stored)
    changes.apply_upsert(warehouse, "things", spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string"), "id")
    assert rows(warehouse.table("silver", "things")) == [(1, "a"), (2, "B"), (3, "c")]
    with pytest.raises(Exception):
        changes.apply_upsert(warehouse, "things", spark.createDataFrame([(4, "x"), (4, "y")], "id int, v string"), "id")
    assert rows(warehouse.table("silver", "things")) == [(1, "a"), (2, "B"), (3, "c")]


def test_history_versions(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    second = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d")], "id int, v string")
    history = changes.history_merge(changes.history_merge(None, first, "id", "2024-01-01"), second, "id", "2024-02-01")
    got = sorted((r.id, r.v, str(r.valid_from), str(r.valid_to)) for r in history.collect())
    assert got == [
        (1, "a", "2024-01-01", "None"),
        (2, "B", "2024-02-01", "None"),
        (2, "b", "2024-01-01", "2024-02-01"),
        (3, "c", "2024-01-01", "2024-02-01"),
        (4, "d", "2024-02-01", "None"),
    ]


def test_history_sees_a_value_move_between_columns(spark):
    first = spark.createDataFrame([(1, "Ana", None)], "id int, first_name string, last_name string")
    second = spark.createDataFrame([(1, None, "Ana")], first.schema)
    history = changes.history_merge(changes.history_merge(None, first, "id", "2024-01-01"), second, "id", "2024-02-01")
    assert sorted((r.first_name or "", r.valid_to is None) for r in history.collect()) == [("", True), ("Ana", False)]
