import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from layerwise.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text, rate=50, suffix_first=80):
    """The same cuts, found by walking over all units."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [
    None, "", " ", "word", " led by space", "ends in space \n\t ", "né 日本 \U0001f600 x y", "a <P> inside", "<S", "<M", "close <S",
    "P> opens with a marker's end", "many words " * 5000, "\x0b\x0c one", "same", "same", "no-spaces" * 2000,
]


def test_equals_a_walk_over_all_units(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "extra") for i in range(20 * len(TEXTS))] + [(None, "id unknown", "x"), (3, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string")
    for rate, share in ((50, 80), (100, 0)):
        made = fim.fill_in_middle(docs, rate=rate, suffix_first=share)
        back = fim.restored(F.col("output"), F.col("form"))
        got = [tuple(r) for r in made.withColumn("back", back).collect()]
        expected = [(*by_hand(i, text, rate, share), text or "") for i, text, _ in rows]
        assert sorted(got, key=str) == sorted(expected, key=str)
        assert {form for _, _, form, *_ in got} == ({"plain", "spm", "psm"} if share else {"plain", "psm"})


def test_skip_list_reaches_every_rank():
    widths = np.arange(1000) % 7 + 1
    units = fim.UnitSkipList(widths)
    assert len(units.lanes) > 3
    assert [units.code_points(rank) for rank in range(1001)] == [0, *np.cumsum(widths)]


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
