"""Operators without reference SQL, checked against brute-force computations."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from layerwise import jobs
from layerwise import schemas as S
from layerwise.functions.keys import DEMOGRAPHICS_PREFIX, LOCATIONS_PREFIX
from layerwise.operators.scan import running_max_before
from layerwise.operators.sketches import heavy_hitters
from layerwise.plans import basket, reports
from tests.conftest import data_folder


def raw_table(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def normalize(value, prefix=None):
    if value is None:
        return None
    u = value.strip(" ").upper()
    if prefix and u.startswith(prefix):
        u = u[len(prefix):]
    return u


def test_identity_groups_equal_union_find(spark):
    folder = data_folder("odd")
    nodes = []
    for table, prefix in ((S.CRM_CUSTOMERS, None), (S.ERP_DEMOGRAPHICS, DEMOGRAPHICS_PREFIX), (S.ERP_LOCATIONS, LOCATIONS_PREFIX)):
        for pos, row in enumerate(raw_table(folder, table)):
            raw = row["cst_id"] if table == S.CRM_CUSTOMERS else row["cid"]
            key = row["cst_key"].strip(" ").upper() if table == S.CRM_CUSTOMERS and row["cst_key"] is not None else None
            nodes.append((table, pos, raw, normalize(raw, prefix), key))
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first = {}
    for i, (_, _, _, nid, key) in enumerate(nodes):
        for token in (("I", nid), ("K", key)):
            if token[1] is None:
                continue
            if token in first:
                parent[find(i)] = find(first[token])
            else:
                first[token] = i
    members = defaultdict(list)
    for i in range(len(nodes)):
        members[find(i)].append(i)
    expected = set()
    for group in members.values():
        ids = [nodes[i][3] for i in group if nodes[i][3] is not None]
        for i in group:
            expected.add((nodes[i][0], nodes[i][1], nodes[i][2], min(ids) if ids else None, len(group)))
    got = {tuple(r) for r in jobs.customer_identity_groups(spark, folder).collect()}
    assert got == expected


def test_heavy_hitters_bounds(spark):
    # Made-up keys: a hot one, one at exactly 1%, one at 0.85% and a long tail
    # with far more distinct keys per partition than the sketch has counters.
    keys = ["hot"] * 10000 + ["edge"] * 1000 + ["near"] * 850 + [f"k{i}" for i in range(88000)] + [None] * 150
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(4)
    n = len(keys)
    truth = Counter(k for k in keys if k is not None)
    found = {r.key: r.line_count for r in heavy_hitters(df, "key", 0.01).collect()}
    assert {"hot", "edge"} <= set(found)
    for key, count in truth.items():
        if count < 0.009 * n:
            assert key not in found
    for key, estimate in found.items():
        assert truth[key] - 0.001 * n <= estimate <= truth[key]


def test_running_max_matches_brute_force(spark):
    import datetime as dt

    values = [None if i % 7 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=(i * 37) % 400) for i in range(500)]
    df = spark.createDataFrame(list(enumerate(values)), "pos long, d date")
    got = {r.pos: r.seen for r in running_max_before(df, "pos", "d", "seen", chunk_rows=37).collect()}
    best = None
    for pos, value in enumerate(values):
        assert got[pos] == best
        if value is not None and (best is None or value > best):
            best = value


def test_top_k_keeps_ties_at_the_boundary(spark):
    data = [(i, None if v is None else float(v)) for i, v in enumerate([9, 9, 8, 7, 7, 7, 5, 4, 3, 3, 3, 2, 1, None])]
    df = spark.createDataFrame(data, "id int, v double")
    got = sorted((r.id, r.rank_no) for r in reports.top_k(df, "v", 8, descending=True).collect())
    assert got == [(0, 1), (1, 1), (2, 3), (3, 4), (4, 4), (5, 4), (6, 7), (7, 8)]
    got = sorted((r.id, r.rank_no) for r in reports.top_k(df, "v", 3, descending=False).collect())
    assert got == [(8, 3), (9, 3), (10, 3), (11, 2), (12, 1)]


def test_product_pairs_match_brute_force(spark):
    sales = jobs.silver_sales(spark, data_folder("sf0.001"))
    baskets = defaultdict(set)
    lines = sales.select("order_number", "product_key").collect()
    orders = len({r.order_number for r in lines} - {None})
    for r in lines:
        if r.order_number is not None and r.product_key is not None:
            baskets[r.order_number].add(r.product_key)
    pairs = Counter()
    for items in baskets.values():
        ordered = sorted(items)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                pairs[(a, b)] += 1
    expected = {(a, b, c, c / orders) for (a, b), c in pairs.items() if c >= 3}
    got = {(r.product_a, r.product_b, r.orders, r.support) for r in basket.product_pairs(sales, 3).collect()}
    assert {(a, b, c, round(s, 12)) for a, b, c, s in got} == {(a, b, c, round(s, 12)) for a, b, c, s in expected}


def test_approx_column_profile_within_bounds(spark):
    folder = data_folder("sf0.01")
    exact = {(r.table_name, r.column_name): r for r in jobs.column_profile(spark, folder).collect()}
    for r in jobs.approx_column_profile(spark, folder).collect():
        truth = exact[(r.table_name, r.column_name)]
        assert r.row_count == truth.row_count and r.null_count == truth.null_count
        if truth.distinct_count < 100:
            assert r.approx_distinct == truth.distinct_count
        else:
            assert abs(r.approx_distinct - truth.distinct_count) <= 0.05 * truth.distinct_count


def test_approx_revenue_quantiles_rank_error(spark):
    folder = data_folder("sf0.01")
    flat = jobs.sales_flat(spark, folder).filter(F.col("revenue").isNotNull())
    values = defaultdict(list)
    for r in flat.select("category", "revenue").collect():
        values[r.category].append(r.revenue)
    for r in jobs.approx_revenue_quantiles(spark, folder).collect():
        ordered = sorted(values[r.category])
        n = len(ordered)
        assert r.lines == n
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.revenue_at_q]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_cleansing_accounts_for_every_row(spark):
    folder = data_folder("odd")
    for accepted_job, rejected_job, table, key in (
        (jobs.cleanse_customers, jobs.cleanse_customers_rejected, S.CRM_CUSTOMERS, "cst_id"),
        (jobs.cleanse_products, jobs.cleanse_products_rejected, S.CRM_PRODUCTS, "prd_id"),
    ):
        accepted = accepted_job(spark, folder)
        rejected = rejected_job(spark, folder)
        source = Counter(tuple(r.values()) for r in raw_table(folder, table))
        both = Counter(tuple(r) for r in accepted.collect()) + Counter(tuple(r)[:-1] for r in rejected.collect())
        assert both == source
        ids = [int(r[key].strip(" ")) for r in accepted.collect()]
        assert len(ids) == len(set(ids))
