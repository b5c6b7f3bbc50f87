"""Mix the sources of a corpus to target weights, in shards of fixed-length blocks of words.

1. The words of each source form one stream, cut into blocks of ``block_words``;
   the last block of a source may be shorter.
2. Each source gets a target share of all words by its weight, at most
   ``MAX_REPEATS`` times what it has; the excess goes to the others.
3. The mix is a row of shards with about ``SHARD_SLOTS`` slots each. Every shard draws
   its slots per source from a multinomial over what the sources still have to give,
   so every shard resembles the mix and the totals come out as planned. Shards are
   drawn in groups, each in a task and with its own part of the totals.
4. The slots of a source run through a pseudorandom permutation of its block
   numbers, a new one for each pass, and join the blocks by number.

``mix_shards`` returns the packed shards, ``mix`` the documents that they hold and
``mix_report`` what they take of each document.

No block is drawn more than ``MAX_REPEATS`` times. The place of a document in its stream
follows from its id, source and text, and every other choice from the seed, so reruns
agree however the table is split into files; rows equal in all three may swap places. A
NULL or blank text has no words and is never drawn; a NULL source is a source of its own.
The number of sources is small (one target each on the driver), while a single source may
hold most rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.config import write_once

BLOCK_WORDS = 64
MAX_REPEATS = 3
SHARD_SLOTS = 4096
GROUP_SHARDS = 64  # shards that one task draws after each other
_CHUNK_ROWS = 10_000  # documents whose place in the stream one task works out

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def target_sizes(sizes: list[int], weights: list[float]) -> list[float]:
    """Share out the sum of ``sizes`` by weight; what a source cannot give goes to the others."""
    targets = [0.0] * len(sizes)
    rest, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        share = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * share > MAX_REPEATS * sizes[i]]
        for i in full or open_:
            targets[i] = float(MAX_REPEATS * sizes[i]) if full else weights[i] * share
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def draw_group(slots: list[int], group: int, groups: int, shards: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """``(shard, source number, first slot, slots)`` of each draw of one group of ``shards`` shards.

    The group holds its even part of every source's slots, and its draws add up to that.
    """
    first = np.array([n * group // groups for n in slots], np.int64)
    left = np.array([n * (group + 1) // groups for n in slots], np.int64) - first
    rng, total = np.random.default_rng([seed, group]), int(left.sum())
    for shard in range(shards):
        size = total * (shard + 1) // shards - total * shard // shards
        counts = np.zeros_like(left)
        while size > counts.sum():
            open_ = left - counts
            counts += np.minimum(rng.multinomial(size - counts.sum(), open_ / open_.sum()), open_)
        for number in np.flatnonzero(counts).tolist():
            yield group * shards + shard, number, int(first[number]), int(counts[number])
        first, left = first + counts, left - counts


def draw_shards(spark: SparkSession, slots: list[int], seed: int) -> DataFrame:
    """The draws of all shards: ``shard``, source ``number``, ``first`` slot and count ``n``."""
    shards = -(-sum(slots) // SHARD_SLOTS)
    groups, size = -(-shards // GROUP_SHARDS), min(shards, GROUP_SHARDS)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch["id"].tolist():
                yield pd.DataFrame(draw_group(slots, group, groups, size, seed), columns=["shard", "number", "first", "n"])

    return spark.range(groups).mapInPandas(draw, "shard long, number int, first long, n long")


def _permutation(blocks: int, rng: np.random.Generator) -> tuple[int, int]:
    """Factor and shift of the map ``j -> (factor * j + shift) % blocks``, which visits every block once."""
    factor = int(rng.integers(1, min(max(blocks, 2), 1 << 20)))
    while math.gcd(factor, blocks) > 1:
        factor = factor % (1 << 20) + 1
    return factor, int(rng.integers(0, blocks))


def draw_blocks(docs: DataFrame, weights: tuple[float, ...], block_words: int, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Which blocks the shards draw, and where the documents lie in the blocks.

    ``docs`` has a unique ``row`` number, a ``place`` that follows from its content,
    ``source`` and ``size`` (words). ``weights`` go to the sources in code-point order,
    NULL last, and repeat. Returns

    - the documents with ``source_size`` and ``target``;
    - their pieces: source ``number``, ``block``, the piece's place ``start`` in the
      stream, its ``first`` word in the document and its ``length`` in words;
    - the draws: ``shard``, source ``number``, ``slot`` and ``block``.
    """
    spark = docs.sparkSession
    totals = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(totals))])
    blocks = [-(-size // block_words) for size in sizes]
    slots = [round(t * b / s) if s else 0 for t, b, s in zip(targets, blocks, sizes)]
    rng = np.random.default_rng(seed)
    passes = [[_permutation(b, rng) if b else (1, 0) for _ in range(MAX_REPEATS)] for b in blocks]
    sources = spark.createDataFrame(
        [(i, r.source, s, t, b, [f for f, _ in p], [m for _, m in p])
         for i, (r, s, t, b, p) in enumerate(zip(totals, sizes, targets, blocks, passes))],
        "number int, source string, source_size long, target double, blocks long, factors array<long>, shifts array<long>",
    )
    j, turn = F.col("slot") % F.col("blocks"), F.floor(F.col("slot") / F.col("blocks")).cast("int")
    drawn = (
        draw_shards(spark, slots, seed).repartition("shard", "number")
        .select("shard", "number", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("slot"))
        .join(F.broadcast(sources.select("number", "blocks", "factors", "shifts")), "number")
        .select("shard", "number", "slot", ((F.get("factors", turn) * j + F.get("shifts", turn)) % F.col("blocks")).alias("block"))
    )
    # The place of each document in its source's stream: first among the documents
    # of its chunk, then after all earlier chunks.
    chunks = -(-sum(r.rows for r in totals) // _CHUNK_ROWS) or 1
    named = docs.join(F.broadcast(sources.select("number", "source", "source_size", "target")), docs["source"].eqNullSafe(sources["source"]))
    placed = named.select("row", "place", "size", "number", "source_size", "target", F.pmod("place", F.lit(chunks)).alias("chunk"))
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("number", "chunk").agg(F.sum("size").alias("n")).select(
        "number", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("number", "chunk").orderBy("place", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("end", F.sum("size").over(within)).join(offsets, ["number", "chunk"])
    placed = placed.withColumn("end", F.col("end") + F.col("offset")).withColumn("start", F.col("end") - F.col("size"))
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    pieces = placed.filter("size > 0").select("row", "number", "start", "end", block.alias("block"))
    begin = F.greatest(F.col("block") * block_words, F.col("start"))
    length = F.least((F.col("block") + 1) * block_words, F.col("end")) - begin
    pieces = pieces.select(
        "row", "number", "block", begin.alias("start"), (begin - F.col("start")).alias("first"), length.alias("length")
    )
    return placed.select("row", "source_size", "target"), pieces, drawn


def plan_mix(docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """What the shards take of each document.

    Takes the same ``docs`` as ``draw_blocks``. Returns ``row``, ``source_size``,
    ``target``, ``taken`` (words, repeats counted), and per block that the document
    touches its first word ``firsts``, word count ``lengths`` and draws ``times``.
    """
    placed, pieces, drawn = draw_blocks(docs, weights, block_words, seed)
    times = drawn.groupBy("number", "block").agg(F.count("*").cast("int").alias("times"))
    taken = (
        pieces.join(times, ["number", "block"])
        .select("row", F.struct("first", "length", "times").alias("piece"))
        .groupBy("row")
        .agg(F.sum(F.col("piece.length") * F.col("piece.times")).alias("taken"), F.array_sort(F.collect_list("piece")).alias("pieces"))
    )
    return placed.join(taken, "row", "left").select(
        "row", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.col("pieces.first").alias("firsts"), F.col("pieces.length").alias("lengths"), F.col("pieces.times").alias("times"),
    )


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place() -> Column:
    return F.xxhash64("doc_id", "source", "text").alias("place")


def mix_report(docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken`` for every document."""
    sized = write_once(
        docs.select("doc_id", "source", word_count("text").alias("size"), _place(), F.monotonically_increasing_id().alias("row")), "sizes"
    )
    return sized.join(plan_mix(sized, weights, block_words, seed), "row").select("doc_id", "size", "source_size", "target", "taken")


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The written documents with a row number each, and their places and sizes."""
    numbered = write_once(docs.select(F.struct("*").alias("doc"), _place(), F.monotonically_increasing_id().alias("row")), "numbered")
    sized = numbered.select("row", "place", "doc.source", word_count("doc.text").alias("size"))
    return numbered, write_once(sized, "sizes")


def mix_shards(docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """The packed shards: ``shard``, ``source``, ``slot`` (of the source) and the ``text`` of the block in it.

    Every text has ``block_words`` words, less only in the last block of a source.
    Stretches of different documents are parted by a line break.
    """
    numbered, sized = _numbered(docs)
    _, pieces, drawn = draw_blocks(sized, weights, block_words, seed)

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series, pieces: pd.Series) -> pd.Series:
        return pd.Series([stretches(text, [(p["first"], p["length"]) for p in found]) for text, found in zip(texts, pieces)])

    held = pieces.groupBy("row").agg(F.collect_list(F.struct("first", "length", "number", "block", "start")).alias("pieces"))
    texts = numbered.join(held, "row").select("doc.source", F.explode(F.arrays_zip("pieces", cut("doc.text", "pieces").alias("text"))).alias("of"))
    blocks = texts.groupBy("of.pieces.number", "of.pieces.block").agg(
        F.first("source").alias("source"), F.array_sort(F.collect_list(F.struct("of.pieces.start", "of.text"))).alias("parts")
    )
    return drawn.join(blocks, ["number", "block"]).select("shard", "source", "slot", F.array_join("parts.text", "\n").alias("text"))


def mix(docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """The documents in the mix, with the columns of ``docs``.

    One row for every pass in which the shards take words of a document: the whole
    text, or the stretches taken, with a line break where words were left out.
    ``n_chars``, where present, is counted anew.
    """
    numbered, sized = _numbered(docs)
    plan = plan_mix(sized, weights, block_words, seed).filter("taken > 0")

    @F.pandas_udf("array<string>")
    def take(texts: pd.Series, firsts: pd.Series, lengths: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series([passes_of(*row) for row in zip(texts, firsts, lengths, times)])

    mixed = numbered.join(plan, "row").select("doc", F.explode(take("doc.text", "firsts", "lengths", "times")).alias("taken_text"))
    new = {"text": F.col("taken_text"), "n_chars": F.length("taken_text")}
    return mixed.select(*(new.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def stretches(text: str, pieces: list[tuple[int, int]]) -> list[str]:
    """The text of each piece, given by its first word and its length in words."""
    spans = [m.span() for m in _WORD.finditer(text)]
    return [text[spans[first][0] : spans[first + length - 1][1]] for first, length in pieces]


def passes_of(text: str, firsts: np.ndarray, lengths: np.ndarray, times: np.ndarray) -> list[str]:
    """The text that each pass takes, given the drawn pieces in order."""
    out, spans = [], None
    for turn in range(1, int(max(times)) + 1):
        runs: list[list[int]] = []
        for first, length, n in zip(firsts, lengths, times):
            if n >= turn:
                if runs and runs[-1][1] == first:
                    runs[-1][1] += length
                else:
                    runs.append([first, first + length])
        spans = spans or [m.span() for m in _WORD.finditer(text)]
        whole = runs == [[0, len(spans)]]
        out.append(text if whole else "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in runs))
    return out
