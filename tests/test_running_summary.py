"""The running sales summary against a full one, on made-up flat lines."""

from datetime import date
from decimal import Decimal as D

from layerwise.config import run_folder
from layerwise.plans import gold, running_summary
from layerwise.plans.storage import Warehouse
from tests.conftest import rows

FLAT = "order_number string, order_date date, country string, category string, quantity int, revenue decimal(12,2), margin decimal(18,2)"
MAY, JUNE = date(2024, 5, 3), date(2024, 6, 1)


def test_changes_keep_the_summary_equal_to_a_full_one(spark):
    def flat(*lines):
        return spark.createDataFrame(list(lines), FLAT)

    kept = [("A1", MAY, "Peru", "Toys", 1, D(5), D(2)), ("A1", JUNE, "Peru", None, None, None, None), (None, MAY, None, None, 2, D(8), None)]
    old = [("B2", MAY, "Peru", "Toys", 3, D(9), D(-1)), ("B2", MAY, "Peru", "Toys", 3, D(9), D(-1)), ("C3", None, "Chile", "Toys", 1, D(1), D(1))]
    new = [("B2", MAY, "Peru", "Toys", None, None, None), ("D4", JUNE, "Peru", None, 4, D(4), D(4)), (None, MAY, None, None, 1, None, None)]
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    running_summary.start(warehouse, flat(*kept, *old))
    assert rows(running_summary.summary(warehouse)) == rows(gold.sales_summary(flat(*kept, *old)))

    batch = flat(*new)
    assert running_summary.apply_change(warehouse, "resent", batch, batch)
    assert not running_summary.apply_change(warehouse, "resent", batch, batch)
    assert rows(running_summary.summary(warehouse)) == rows(gold.sales_summary(flat(*kept, old[2], *new)))

    gone = flat(old[2], new[1], new[2]).select("order_number")  # its NULL cancels nothing
    assert running_summary.apply_change(warehouse, "cancelled", gone)
    assert rows(running_summary.summary(warehouse)) == rows(gold.sales_summary(flat(*kept, new[0], new[2])))
    assert running_summary.apply_change(warehouse, "nothing", gone.filter("order_number IS NULL"))
    assert rows(running_summary.summary(warehouse)) == rows(gold.sales_summary(flat(*kept, new[0], new[2])))

    running_summary.start(warehouse, flat(*new))
    running_summary.apply_change(warehouse, "after a new start", flat(new[1]).select("order_number"))
    assert rows(running_summary.summary(warehouse)) == rows(gold.sales_summary(flat(new[0], new[2])))


def test_order_changes_are_stored_in_order_without_moving_them_again(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(Warehouse, "replace_all", lambda self, layer, tables, **_: stored.update(tables))
    lines = [(f"A{i * 7 % 50:02}", MAY, "Peru", "Toys", 1, D(5), D(2)) for i in range(50)]
    running_summary.start(Warehouse(spark, run_folder(spark, "warehouse")), spark.createDataFrame(lines, FLAT))
    changes = stored[running_summary.ORDER_CHANGES]
    assert "Exchange" not in changes._jdf.queryExecution().executedPlan().toString()
    parts = changes.select("order_number").rdd.glom().collect()
    assert sum(map(len, parts)) == 50 and all(part == sorted(part) for part in parts)
