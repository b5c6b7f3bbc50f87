"""SimHash near-duplicates, linked through a Gray-order hierarchical index.

**Fingerprints.** A text's words are lower-cased (A-Z) and joined into shingles;
each bit of the fingerprint is the majority vote of the shingles' hashes.

**Links.** Two fingerprints that differ in at most ``d`` bits agree in one of
``d + 1`` bit segments, so every fingerprint is sent to the groups that share one
of its segments. A group sorts its fingerprints by Gray rank and builds a tree
over them whose nodes hold the bit pattern shared by all fingerprints below. Two
nodes are compared on the bits that both share: once the differences exceed ``d``,
no pair below them is looked at. Pairs already known to be connected are skipped
and each group returns one link per fingerprint at most, so large clusters of
near copies do not produce all their pairs.

**Components** are the transitive closure of the links.

Exact copies share a fingerprint and cost one row from there on. NULL and blank
texts have fingerprint zero and link like any other. Rows that repeat a
``doc_id`` each return a row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.config import write_once
from layerwise.operators.graph import connected_components

_SEED = 42
_FAN = 8
_PART = 1 << 16  # shingles whose bits are counted at a time
_GROUP_BITS = 8  # leading segment bits that pick a group
_FRONTIER = 1 << 14  # pairs of nodes that are opened at a time


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], _SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _PART):
        part = np.array(hashes[at : at + _PART], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a long (its bits, sign included)."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text.cast("binary"))


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair; every label names the least member of its set."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(label, jump := label[label]):
            label[:] = jump


def link_group(prints: np.ndarray, max_bits: int, equal_bits: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Connect distinct fingerprints within ``max_bits`` of each other that agree in the top ``equal_bits``.

    Returns the fingerprints and, for each, one member of its connected set.
    """
    x = prints[np.argsort(gray_rank(prints), kind="stable")]
    equal = ~np.uint64((1 << (64 - equal_bits)) - 1)

    def close(apart: np.ndarray) -> np.ndarray:
        return (apart & equal == 0) & (np.bitwise_count(apart) <= max_bits)

    label = np.arange(len(x))
    near = np.flatnonzero(close(x[1:] ^ x[:-1]))
    _merge(label, near, near + 1)
    levels = [(x, np.full(len(x), ~np.uint64(0)))]
    low, high = x, x
    while len(low) > 1:
        cut = np.arange(0, len(low), _FAN)
        low, high = np.bitwise_and.reduceat(low, cut), np.bitwise_or.reduceat(high, cut)
        levels.append((low, ~(low ^ high)))
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    step = np.arange(_FAN)
    while stack:
        depth, a, b = stack.pop()
        if len(a) > _FRONTIER:
            stack += [(depth, a[i : i + _FRONTIER], b[i : i + _FRONTIER]) for i in range(0, len(a), _FRONTIER)]
            continue
        if depth == 0:
            _merge(label, a, b)
            continue
        # Subtrees that are one connected set already need no second look.
        span = _FAN**depth
        first, last = np.minimum(a * span, len(x) - 1), np.minimum((b + 1) * span, len(x)) - 1
        whole = _uniform(label)
        open_ = ~((whole[first] >= np.minimum((a + 1) * span, len(x)) - 1) & (whole[b * span] >= last) & (label[first] == label[last]))
        a, b = a[open_], b[open_]
        left = (a[:, None, None] * _FAN + step[None, :, None]).repeat(_FAN, 2).ravel()
        right = (b[:, None, None] * _FAN + step[None, None, :]).repeat(_FAN, 1).ravel()
        pattern, shared = levels[depth - 1]
        fits = (left < len(pattern)) & (right < len(pattern)) & ((left < right) if depth == 1 else (left <= right))
        left, right = left[fits], right[fits]
        fits = close((pattern[left] ^ pattern[right]) & shared[left] & shared[right])
        stack.append((depth - 1, left[fits], right[fits]))
    return x, x[label]


def _uniform(label: np.ndarray) -> np.ndarray:
    """For each place, the last place up to which the labels stay the same."""
    ends = np.flatnonzero(np.append(label[1:] != label[:-1], True))
    return ends[np.searchsorted(ends, np.arange(len(label)))]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``src``, ``dst`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    edges = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    # Turned so that the segment comes first, fingerprints that share it sort together.
    turned = F.array(*[
        F.struct(
            F.lit(i).alias("segment"),
            F.shiftleft("fingerprint", a).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - a) if a else F.lit(0)).alias("bits"),
        )
        for i, a in enumerate(edges[:-1])
    ])

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        start, end = edges[key[0]], edges[key[0] + 1]
        x, member = link_group(group["bits"].to_numpy().view(np.uint64), max_bits, end - start)
        linked = x != member
        left, right = np.uint64(start), np.uint64((64 - start) % 64)
        back = [(v >> left) | (v << right) if start else v for v in (x[linked], member[linked])]
        return pd.DataFrame({"src": back[0].view(np.int64), "dst": back[1].view(np.int64)})

    routed = prints.select(F.explode(turned).alias("at")).select("at.*")
    # Neighbouring segment values share a group: fewer, fuller groups find the same links.
    top = F.shiftrightunsigned("bits", 64 - _GROUP_BITS).alias("top")
    return routed.groupBy("segment", top).applyInPandas(link, "src long, dst long")


def _components(prints: DataFrame, first: str, max_bits: int) -> DataFrame:
    """Each ``vertex`` (fingerprint) with the ``label`` of its component and the least ``first`` of its rows."""
    nodes = write_once(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), "fingerprints")
    labels = connected_components(near_links(nodes, max_bits), nodes.select(F.col("fingerprint").alias("vertex")))
    return labels.join(nodes.withColumnRenamed("fingerprint", "vertex"), "vertex")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the least ``doc_id`` of the document's component."""
    prints = write_once(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    named = _components(prints, "doc_id", max_bits)
    least = named.groupBy("label").agg(F.min("first").alias("component_id"))
    named = named.join(least, "label").select(F.col("vertex").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _row_key(doc_id: Column, text: Column) -> Column:
    """A string that only rows with the same ``doc_id`` and text share, NULLs told apart from empty values."""
    named = F.coalesce(F.concat(F.lit("="), doc_id.cast("string")), F.lit(""))
    return F.concat(named, F.lit(" "), F.coalesce(F.sha2(text.cast("binary"), 256), F.lit("")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each component: the one with the least ``doc_id``.

    A row without a ``doc_id`` stays only if its whole component has none. Rows
    that share a ``doc_id`` but not their text are different documents.
    """
    key = _row_key(F.col("doc_id"), F.col("text"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("key"))
    prints = docs.select(place.alias("place"), simhash(F.col("text"), shingle_words).alias("fingerprint"))
    kept = _components(prints, "place", max_bits).groupBy("label").agg(F.min("first").alias("first")).select("first.key")
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
