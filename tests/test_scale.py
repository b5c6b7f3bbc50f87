"""Joins and groupings that must not move every sales line."""

from collections import Counter

import pytest

from layerwise import jobs
from layerwise.operators import cleanse
from tests.conftest import data_folder


@pytest.mark.parametrize("sent", [10, 0])
def test_only_repeated_rows_are_grouped(spark, monkeypatch, sent):
    monkeypatch.setattr(cleanse, "SENT_HASHES", sent)
    data = [("a", None), ("a", None), ("a", ""), (None, "a"), ("b", "c"), ("b", "c"), ("b", "c")]
    once, repeated = cleanse.count_copies(spark.createDataFrame(data, "x string, y string"), ["x", "y"])
    assert (once is None) == (sent == 0)
    found = {(r.x, r.y): r.copies for r in repeated.collect()}
    if once is not None:
        assert "Exchange hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
        assert set(found.values()) == {2, 3}
        found |= {tuple(r): 1 for r in once.collect()}
    assert found == Counter(data)


def test_sales_lines_do_not_move_to_the_product_versions(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.flat_sales(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
