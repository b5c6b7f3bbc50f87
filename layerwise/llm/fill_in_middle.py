"""Fill-in-the-middle training texts: cut a text in three and move the middle to the end.

A text is a row of units (a word with the white space before it, and white space
left at the end). Two unit ranks, drawn from a hash of ``doc_id``, cut it. A skip list
over the units finds the code point at which each rank falls; Spark's own string
functions then put the parts together, so texts never come back from Python.

A text that is empty, holds a marker itself or isn't drawn stays as it is (form
``plain``). NULL texts count as empty and a NULL ``doc_id`` as an id of no digits.
Repeated rows give equal results, and an empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Units under one link of an express lane, relative to the lane below.
FAN_OUT = 8

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def unit_widths(text: np.ndarray) -> np.ndarray:
    """The code points of every unit of a text given as UTF-8 bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    space = _SPACE[text]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    starts = np.concatenate(([0], ends))
    # Every code point has one byte that doesn't continue another.
    return np.add.reduceat((text & 0xC0) != 0x80, starts, dtype=np.int64)


class UnitSkipList:
    """Units of one text under express lanes, each link carrying its widths in units and in code points."""

    def __init__(self, widths: np.ndarray) -> None:
        self.units = len(widths)
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > FAN_OUT:
            links = np.arange(0, len(self.lanes[-1][0]), FAN_OUT)
            self.lanes.append(tuple(np.add.reduceat(lane, links) for lane in self.lanes[-1]))

    def code_points(self, rank: int) -> int:
        """How many code points the first ``rank`` units hold."""
        link = passed = reached = 0
        for units, widths in reversed(self.lanes):
            link *= FAN_OUT
            while link < len(units) and passed + units[link] <= rank:
                passed += units[link]
                reached += widths[link]
                link += 1
        return int(reached)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(texts: pa.Array, draw_a: pa.Array, draw_b: pa.Array) -> pa.Array:
    """The units of every text, and the code points before each of its two cuts."""
    found = np.zeros((3, len(texts)), np.int64)
    for i, (text, a, b) in enumerate(zip(texts, draw_a.to_pylist(), draw_b.to_pylist())):
        units = UnitSkipList(unit_widths(np.frombuffer(text.as_buffer(), np.uint8)))
        ranks = sorted((a % (units.units + 1), b % (units.units + 1)))
        found[:, i] = units.units, *map(units.code_points, ranks)
    return pa.StructArray.from_arrays([pa.array(x) for x in found], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Reorder about ``rate`` percent of the texts of ``docs`` (``doc_id``, ``text``).

    ``suffix_first`` percent of these start with the suffix (form ``spm``), the others
    with the prefix (``psm``). Returns ``doc_id``, ``n`` (units), ``form``, the lengths
    ``prefix_chars`` and ``middle_chars`` (NULL if plain) and the ``output``.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("_hash", at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), drawn.alias("_hash"))
    text = F.col("text")
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draws[2] % 100 >= rate)
    cut = texts.select(
        "doc_id", "text", _cuts(text.cast("binary"), draws[0], draws[1]).alias("cut"),
        F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
    )
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    reordered = F.col("form") != "plain"
    return cut.select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(reordered, F.col("cut.first")).alias("prefix_chars"),
        F.when(reordered, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(text).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an output of the given form."""
    def outer(second: str) -> tuple[Column, Column]:
        """The parts after the first marker and after ``second``."""
        rest = F.substring_index(F.substring_index(output, second, -1), MIDDLE, 1)
        return F.substring(F.substring_index(output, second, 1), F.lit(len(PREFIX) + 1), F.length(output)), rest

    middle = F.substring_index(output, MIDDLE, -1)
    psm_prefix, psm_suffix = outer(SUFFIX)
    spm_suffix, spm_prefix = outer(PREFIX)
    return (
        F.when(form == "psm", F.concat(psm_prefix, middle, psm_suffix))
        .when(form == "spm", F.concat(spm_prefix, middle, spm_suffix))
        .otherwise(output)
    )
