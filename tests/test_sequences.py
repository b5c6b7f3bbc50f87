import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

from layerwise.plans.sequences import purchase_sequences
from tests.conftest import rows

SCHEMA = "customer_id int, product_key string, order_date date"


def test_sequences_equal_enumeration(spark):
    rng = random.Random(3)
    start = date(2024, 1, 1)
    lines = [(rng.randrange(60), rng.choice("ABCDEF"), start + timedelta(rng.randrange(12))) for _ in range(420)]
    lines += [(c, p, start + timedelta(40 + i)) for c in range(60, 75) for i, p in enumerate(["X", "Y", "Z", "", "X"])]
    lines += [(None, "A", start), (1, None, start), (2, "B", None), lines[0]]

    first = {}
    for customer, product, day in lines:
        if None not in (customer, product, day):
            key = customer, product
            first[key] = min(day, first.get(key, day))
    taken = {}
    for (customer, product), day in first.items():
        taken.setdefault(customer, []).append((day, product))
    support = Counter()
    for uptake in taken.values():
        uptake.sort()
        for size in range(2, len(uptake) + 1):
            for chosen in combinations(uptake, size):
                if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:])):
                    support[tuple(p for _, p in chosen)] += 1
    wanted = {s: n for s, n in support.items() if n >= 10 and n * 100 >= 12 * len(taken)}

    found = purchase_sequences(spark.createDataFrame(lines, SCHEMA), min_percent=12, min_customers=10).collect()
    assert {tuple(r.products): r.customers for r in found} == wanted and len(found) == len(wanted)
    assert ("X", "Y", "Z", "") in wanted
    assert all(r.share == r.customers / len(taken) for r in found)


def test_no_sales_give_no_sequences(spark):
    assert rows(purchase_sequences(spark.createDataFrame([], SCHEMA))) == []
