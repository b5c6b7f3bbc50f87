"""Write tokenised documents as compressed blocks of token ids, and read them back.

A token folder holds three Parquet tables:

- ``blocks``: runs of whole documents in ascending ``doc_id`` order, coded by
  :mod:`layerwise.llm.rans`, with the ids and lengths of their documents;
- ``frequencies``: the frequency table that all blocks share;
- ``shards``: for every writing task, the number of tokens before its first one.

Blocks decode independently, so reading is as parallel as the folder is large.
A NULL text counts as empty and keeps only the end id. Rows that repeat a
``doc_id`` follow each other, ordered by their tokens. An empty table gives an
empty folder.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerwise.config import write_once
from layerwise.llm.rans import FrequencyTable, decode_block, encode_block

# A block ends with the document that reaches this many tokens.
BLOCK_TOKENS = 1 << 19
# Words whose ids a worker remembers; beyond that it starts afresh.
KNOWN_WORDS = 1_000_000

_COUNTS = pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())]))
_PIECE = re.compile(r"\s*\S+|\s+")
# Texts are looked up together in groups of about this many characters.
_GROUP = 1 << 18
# New words go to the tokenizer in runs of this many, which it encodes faster than long texts.
_RUN = 256


class TextEncoder:
    """Encode texts with a ``tokenizers`` file, remembering the pieces already encoded.

    Byte-level tokenizers always start a new piece where white space begins, so
    encoding each word with the white space before it gives the ids of the whole
    text. Texts go to other tokenizers whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = id_type(len(vocabulary))
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            not parts.get("normalizer")
            and before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space")
            and before.get("use_regex", True)
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in parts.get("added_tokens") or [])
        )
        self.known: dict[str, bytes] = {}
        # Byte-level vocabularies write a space as U+0120 and a line feed as U+010A.
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[:1] in ("\u0120", "\u010a")]] = True

    def _ids(self, text: str) -> np.ndarray:
        # The batch call leaves out the character offsets, which take a third of the time.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text."""
        if not self.by_piece:
            return [self._ids(text).tobytes() for text in texts]
        out: list[bytes] = []
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= _GROUP:
                out += self._look_up(group)
                group, size = [], 0
        return out + self._look_up(group)

    def _look_up(self, texts: list[str]) -> list[bytes]:
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        cut = [text.replace("\n", " \n").split(" ") for text in texts]
        first = [self._ids(pieces.pop(0)).tobytes() for pieces in cut]
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(cut)))
        # White space beside a space or line feed needs the slower, general cut.
        loose = {p for p in new if not p.strip() or p[-1].isspace() or (p[0] != "\n" and p[0].isspace()) or p[1:2].isspace()}
        if loose:
            for i, text in enumerate(texts):
                if not loose.isdisjoint(cut[i]) or text[:1].isspace():
                    pieces = _PIECE.findall(text)
                    first[i] = self._ids(pieces.pop(0)).tobytes() if pieces else b""
                    cut[i] = [p[p[0] == " " :] if p[0] in " \n" and len(p) > 1 and not p[1].isspace() else " " + p for p in pieces]
            new = set(filterfalse(self.known.__contains__, chain.from_iterable(cut)))
        self._learn(new)
        return [start + b"".join(map(self.known.__getitem__, pieces)) for start, pieces in zip(first, cut)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces: words, line feeds with a word, and after a space any other white space with its word.

        A word stands for itself and the space before it. The first two kinds are
        encoded many at a time: only their first token starts with white space, which
        shows where the ids of each begin.
        """
        plain = [p for p in pieces if p[0] != " "]
        spaced = [p if p[0] == "\n" else " " + p for p in plain]
        runs = [self._ids("".join(spaced[i : i + _RUN])) for i in range(0, len(spaced), _RUN)]
        ids = np.concatenate(runs) if runs else np.array([], self.dtype)
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(plain):
            raise RuntimeError("the tokenizer joins words, which a byte-level tokenizer never does")
        packed, width = ids.tobytes(), self.dtype.itemsize
        bounds = [*(starts * width).tolist(), len(packed)]
        self.known.update(zip(plain, (packed[a:b] for a, b in zip(bounds, bounds[1:]))))
        for piece in pieces.difference(plain):
            self.known[piece] = self._ids(piece[1:]).tobytes()


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2") if vocabulary <= 1 << 16 else np.dtype("<u4")


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and the packed ``ids`` of every text, ``end_id`` last.

    Each task adds one row without ids, whose ``counts`` say how often it wrote each token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        end = np.array([end_id], encoder.dtype).tobytes()
        counts = np.zeros(max(len(encoder.opens), end_id + 1), np.int64)
        for batch in batches:
            ids = [ids + end for ids in encoder.encode([text or "" for text in batch.column("text").to_pylist()])]
            counts += np.bincount(np.frombuffer(b"".join(ids), encoder.dtype), minlength=len(counts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.nulls(len(ids), _COUNTS)], names)
        seen = np.flatnonzero(counts)
        found = pa.StructArray.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token", "n"])
        held = pa.ListArray.from_arrays(pa.array([0, len(seen)], pa.int32()), found)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), held], names)

    names = ["doc_id", "ids", "counts"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary, counts array<struct<token: long, n: long>>"
    )


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise the ``text`` of all ``docs`` and write them to a new token folder."""
    vocabulary = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    dtype = id_type(vocabulary)
    written = write_once(tokenize(docs, tokenizer_file, end_id), "tokens")
    tokens = written.filter("ids IS NOT NULL").select("doc_id", "ids")
    # At most one row per vocabulary entry reaches the driver.
    totals = written.select(F.inline("counts")).groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(vocabulary)
    for row in totals:
        counts[row.token] = row.n
    table = FrequencyTable.from_counts(counts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        position, held, ids, lengths = 0, [], [], []

        def block() -> pa.RecordBatch:
            packed = encode_block(np.concatenate(held), table)
            values = ([shard], [position], [ids], [lengths], [packed])
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, _BLOCK.types)], names=_BLOCK.names)

        size = 0
        for batch in batches:
            for doc_id, packed in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(np.frombuffer(packed, dtype))
                ids.append(doc_id)
                lengths.append(len(held[-1]))
                size += lengths[-1]
                if size >= BLOCK_TOKENS:
                    yield block()
                    position, size, held, ids, lengths = position + size, 0, [], [], []
        if held:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(encode, _BLOCK_DDL).write.parquet(f"{folder}/blocks")
    spark = docs.sparkSession
    frequencies = [(i, int(f)) for i, f in enumerate(table.frequencies) if f]
    spark.createDataFrame(frequencies, "token long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    # One row per writing task, as many as Spark's driver tracks anyway.
    sizes = (
        spark.read.parquet(f"{folder}/blocks")
        .groupBy("shard")
        .agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
        .orderBy("shard")
        .collect()
    )
    before = np.concatenate(([0], np.cumsum([r.n for r in sizes]))).tolist()
    starts = [(r.shard, before[i]) for i, r in enumerate(sizes)]
    spark.createDataFrame(starts, "shard int, start long").coalesce(1).write.parquet(f"{folder}/shards")


_BLOCK_DDL = "shard int, position long, doc_ids array<long>, lengths array<long>, tokens binary"
_BLOCK = pa.schema([
    ("shard", pa.int32()), ("position", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("tokens", pa.binary()),
])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start`` (tokens before it) and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(f"{folder}/frequencies").collect()
    frequencies = np.zeros(max((r.token for r in rows), default=-1) + 1, np.uint64)
    for row in rows:
        frequencies[row.token] = row.frequency
    precision = int(frequencies.sum()).bit_length() - 1
    starts = {r.shard: r.start for r in spark.read.parquet(f"{folder}/shards").collect()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(frequencies, precision)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["tokens"], table).astype("<u4", copy=False)
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                texts = [ids[a:b].tobytes() for a, b in zip(begins, ends)]
                start = begins + row["position"] + starts[row["shard"]]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(start, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return spark.read.parquet(f"{folder}/blocks").mapInArrow(decode, "doc_id long, start long, ids binary")
