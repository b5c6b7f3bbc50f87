"""Benchmark decontamination with a hash set of normalised test n-grams.

Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased.
Every run of ``WINDOW`` consecutive benchmark words is a window; a shorter item
is one window of its own length. The hashes of all windows travel to every task
inside the plan, each document is scanned once, and only hits are checked against
the windows' words. Documents with the same hits are checked together, so a
passage that many documents share costs one look-up.

A NULL or word-less text has no words and no hits, a word-less benchmark item has
no windows, and without windows every document is clean. Rows that repeat a
``doc_id`` are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.config import write_once

WINDOW = 13
# The hash set goes to every task, so its size is bounded: 8 bytes a window.
# Larger benchmarks are looked up by a shuffled join instead.
MAX_SET = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HITS = "array<struct<start:int,length:int,hash:bigint>>"
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def normal_words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({_WORD}+)"), F.lit(1)), F.array().cast("array<string>"))


def _starts(words: str, length: int) -> Column:
    """Start positions of all windows of a length, from 1."""
    last = F.size(words) - (length - 1)
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``length``, ``window`` (its words, space-joined) and ``hash`` of every window, each once."""
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    cut = items.select("item_id", "words", length.alias("length"), F.explode(starts).alias("start")).select(
        "item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("words")
    )
    hashed = F.xxhash64(F.transform("words", lambda w: F.xxhash64(w)))
    return cut.select("item_id", "length", F.array_join("words", " ").alias("window"), hashed.alias("hash")).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, *keep: str) -> DataFrame:
    """Judge every document; returns the ``keep`` columns of ``docs`` in a struct ``doc`` and

    - ``n_words``, and ``n_hit``: how many of them lie in an occurrence of a window;
    - ``spans``: the hit stretches as ``start`` (word number from 1) and ``end`` (exclusive);
    - ``items``: the benchmark items with occurring windows;
    - ``contaminated``: at least one word in twenty is hit.
    """
    windows = write_once(benchmark_windows(benchmark), "windows")
    known = windows.select("length", "hash").distinct()
    quoted = [F.col("`" + c.replace("`", "``") + "`").alias(c) for c in keep]  # names may hold dots
    words = docs.select(F.struct(*quoted).alias("doc"), normal_words(F.col("text")).alias("words"))
    hashed = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    found = _hits_by_set(hashed, known) if known.count() <= MAX_SET else _hits_by_join(hashed, known)
    phrases = F.transform("hits", lambda h: F.array_join(F.slice("words", h["start"], h["length"]), " "))
    found = write_once(
        found.select("doc", F.size("words").alias("n_words"), "hits", F.array_distinct(phrases).alias("phrases")), "passages"
    )
    hit = found.filter(F.size("phrases") > 0).withColumn("passage", F.sha2(F.array_join("phrases", "\n"), 256))
    checked = (
        hit.groupBy("passage").agg(F.first("phrases").alias("phrases"))
        .select("passage", F.explode("phrases").alias("window"))
        .join(windows, "window")
        .groupBy("passage")
        .agg(F.collect_set("item_id").alias("items"), F.collect_set("hash").alias("real"))
    )
    # A hash that two different windows share is rare; its hits are dropped here, and
    # a document without other hits is clean.
    hit = hit.join(checked, "passage", "left").withColumns({
        name: F.coalesce(name, F.array().cast(checked.schema[name].dataType)) for name in ("items", "real")
    })
    real = F.when(F.size("real") < F.size("phrases"), F.filter("hits", lambda h: F.array_contains("real", h["hash"]))).otherwise(F.col("hits"))
    hit = hit.select("doc", "n_words", _merge_spans(real).alias("spans"), "items")
    clean = found.filter(F.size("phrases") == 0).select("doc", "n_words", *(
        F.array().cast(hit.schema[name].dataType).alias(name) for name in ("spans", "items")
    ))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    contaminated = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return clean.union(hit).withColumn("n_hit", n_hit).withColumn("contaminated", contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return find_passages(docs, benchmark, *docs.columns).filter(~F.col("contaminated")).select("doc.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the hit words and what follows each of them cut out of ``text``."""
    judged = find_passages(docs, benchmark, *docs.columns)
    pieces = F.regexp_extract_all("doc.text", F.lit(f"(^{_OTHER}+|{_WORD_ANY_CASE}+{_OTHER}*)"), F.lit(1))
    # Text before the first word is a piece of its own and shifts the others by one.
    shift = F.when(F.col("doc.text").rlike(f"^{_WORD_ANY_CASE}"), 1).otherwise(0)
    hit = lambda i: F.exists("spans", lambda s: (i + shift >= s["start"]) & (i + shift < s["end"]))
    kept = F.array_join(F.filter(pieces, lambda _, i: ~hit(i)), "")
    text = F.when(F.size("spans") > 0, kept).otherwise(F.col("doc.text"))
    return judged.withColumn("text", text).select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def _hits(starts: Column, length: int) -> Column:
    """Windows of one length at the given start positions, with their hashes."""
    return F.transform(starts, lambda i: F.struct(
        i.cast("int").alias("start"), F.lit(length).alias("length"), F.xxhash64(F.slice("hashes", i, length)).alias("hash")
    ))


def _hits_by_set(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Scan all windows of each document against the set of known hashes."""
    sets: dict[int, list[int]] = {}
    for row in known.collect():
        sets.setdefault(row.length, []).append(row.hash)
    none = F.array().cast(_HITS)
    hits = [none]
    for length, hashes in sorted(sets.items()):
        listed = ",".join(f"{h}L" for h in sorted(hashes))
        docs = docs.withColumn(f"at{length}", F.expr(
            f"filter(sequence(1, greatest(size(hashes) - {length - 1}, 1)), i -> "
            f"size(hashes) >= {length} and xxhash64(slice(hashes, i, {length})) in ({listed}))"
        ))
        hits.append(_hits(F.col(f"at{length}"), length))
    return docs.withColumn("hits", F.array_sort(F.concat(*hits)))


def _hits_by_join(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The same for benchmarks too large for a set: join all windows on their hash."""
    lengths = [r.length for r in known.select("length").distinct().collect()]
    docs = write_once(docs.withColumn("row", F.monotonically_increasing_id()), "words")
    spans = F.concat(*(_hits(_starts("hashes", n), n) for n in lengths)) if lengths else F.lit(None).cast(_HITS)
    found = (
        docs.select("row", F.explode(spans).alias("hit")).select("row", "hit.*")
        .join(known, ["length", "hash"], "left_semi")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "hash"))).alias("hits"))
    )
    none = F.array().cast(_HITS)
    return docs.join(found, "row", "left").withColumn("hits", F.coalesce("hits", none))


def _merge_spans(hits: Column) -> Column:
    """Join overlapping or touching hits, which come in order of their start."""

    def step(spans: Column, hit: Column) -> Column:
        start, end = hit["start"], hit["start"] + hit["length"]
        last = F.try_element_at(spans, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], end).alias("end"))
        return F.when(
            (F.size(spans) > 0) & (start <= last["end"]),
            F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined)),
        ).otherwise(F.concat(spans, F.array(F.struct(start.alias("start"), end.alias("end")))))

    return F.aggregate(hits, F.array().cast("array<struct<start:int,end:int>>"), step)
