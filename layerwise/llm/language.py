"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three letters in order of
frequency. A text gets the language whose profile is least out of place: the sum,
over the text's own profile, of how far each n-gram's rank is from its rank in
the language, or the profile length where the language lacks it.

Letters are compared in lower case; anything else counts as a word boundary.
Equal counts rank by character code and equal distances go to the language that
sorts first, so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 300
UNDETERMINED = "und"

_BITS = np.uint64(21)  # a Unicode code point fits
_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
# Texts are counted in parts of this many characters, which bounds memory.
_PART = 1 << 20


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as packed code points, with their counts.

    Each part counts the n-grams that end in it, so the last characters before it are carried over.
    """
    text = text.lower()
    before, after_letter = np.zeros(1, np.uint64), False
    found = []
    for at in range(0, max(len(text), 1), _PART):
        chars = np.frombuffer(text[at : at + _PART].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _LETTER[chars]
        # One boundary on each side of a word is enough.
        kept = np.where(letter, chars, 0)[letter | np.concatenate(([after_letter], letter))[:-1]]
        after_letter = letter[-1:].any()
        end = [0] if at + _PART >= len(text) else []
        chars, old = np.concatenate((before, kept, end)).astype(np.uint64), len(before)
        before = chars[-2:]
        pairs = chars[:-1] << _BITS | chars[1:]
        new = max(old - 2, 0)  # the first triple that ends in this part
        triples = (pairs[:-1] << _BITS | chars[2:])[new:][chars[new + 1 : -1] > 0]
        pairs = pairs[old - 1 :][(chars[old - 1 : -1] > 0) | (chars[old:] > 0)]
        chars = chars[old:]
        found.append(np.unique(np.concatenate((chars[chars > 0], pairs, triples)), return_counts=True))
    return found[0] if len(found) == 1 else add_counts([f[0] for f in found], [f[1] for f in found])


def add_counts(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate(grams), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)


@dataclass
class Profiles:
    """Rank of every profiled n-gram in every language; absent ones rank last."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The least out-of-place language and one minus its share of the largest possible distance."""
        grams, counts = ngram_counts(text) if text else (np.zeros(0, np.uint64), None)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        own = grams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        theirs = np.where((self.grams[at] == own)[:, None], self.ranks[at], PROFILE_LENGTH)
        away = np.minimum(np.abs(theirs - np.arange(len(own))[:, None]), PROFILE_LENGTH)
        away[theirs == PROFILE_LENGTH] = PROFILE_LENGTH
        total = away.sum(0)
        best = int(total.argmin())
        return self.languages[best], 1 - float(total[best]) / (PROFILE_LENGTH * len(own))


def fit_profiles(docs: DataFrame) -> Profiles:
    """Count n-grams over every row of ``docs`` that has a ``text`` and a ``lang``, and keep each language's top ranks."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts = [held.pop(lang)] if lang in held else []
                parts += [ngram_counts(t) for t in texts]
                held[lang] = add_counts([p[0] for p in parts], [p[1] for p in parts])
        for lang, (grams, counts) in held.items():
            yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    counted = (
        docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("lang", "text")
        .mapInPandas(gather, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("place", place).filter(F.col("place") <= PROFILE_LENGTH).collect()
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.uint64))
    ranks = np.full((len(grams), len(languages)), PROFILE_LENGTH)
    for r in rows:
        ranks[np.searchsorted(grams, np.uint64(r.gram)), languages.index(r.lang)] = r.place - 1
    return Profiles(languages, grams, ranks)


def predict_language(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); NULL texts and texts without a letter are ``und``."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
