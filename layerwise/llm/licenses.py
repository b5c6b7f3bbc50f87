"""Find licence notices in documents and name their licence family.

A notice stands on one line or is wrapped over several, with or without comment
marks, but never runs past a line without words. A logistic regression over the word
pairs and triples that occur in known notices gives a stretch of lines a probability
per licence family and for "unknown"; a temperature fitted on held-out examples
calibrates them. A prediction stands only if the stretch also holds most of the word
n-grams of one of the family's notices. Of stretches that overlap, those are reported
that together match their notices best.

The model learns from the notices below with words left out, changed and added;
from sentences that merely speak of licences; and from a bounded sample of ordinary
paragraphs of the corpus for the unknown class. All texts are then scanned whole.

Case, digits' values and punctuation make no difference between notices. NULL and
empty texts have no paragraph with a notice. Repeated rows give repeated results.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.llm.words import mix, slabs, word_hashes

# Ordinary paragraphs the unknown class learns from, and the documents they come from.
MAX_SAMPLE_PARAGRAPHS = 4_000
MAX_SAMPLE_DOCUMENTS = 500
LEAST_PROBABILITY = 0.5
LEAST_OVERLAP = 0.6
# Words that may lie between the first and the last line of a wrapped notice.
REACH = 48
# What another line must add to the overlap to count as part of a notice.
LINE_GAIN = 0.01
UNKNOWN = "unknown"

# Common short notices of each licence family.
NOTICES = {
    "agpl": [
        "This program is free software under the GNU Affero General Public License, version 3.",
        "This work is licensed under the GNU Affero General Public License.",
        "This program is free software: you can redistribute it under the terms of the GNU Affero General Public License.",
        "Licensed under the AGPL.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License.",
        "You may not use this file except in compliance with the License.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Licensed under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "This work is dedicated to the public domain under CC0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the GNU General Public License.",
        "Released under the GPL.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This work is licensed under the GNU Lesser General Public License.",
        "This library is free software: you can redistribute it under the terms of the GNU Lesser General Public License.",
        "Released under the LGPL.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "mpl": [
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License.",
    ],
    "proprietary": [
        "All rights reserved. No part of this publication may be reproduced without written permission.",
        "This document is proprietary and confidential. All rights reserved.",
        "All rights reserved.",
    ],
}

# Sentences about licences that grant none.
OTHER = [
    "The driver lost his license and had to apply for a new one.",
    "She studied at MIT before the software was released under a new name.",
    "The general public is invited to the license hearing.",
    "A fishing license is required under the terms of the state law.",
    "This file is part of the work and you can use it in the library.",
    "The license of the restaurant was renewed under the new rules.",
    "To the extent possible the library will be open to the public.",
    "Apache helicopters were released from the base.",
]


def ngrams(hashes: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and hash of every word pair and triple not parted by a line without words."""
    turned = mix(hashes)
    pair = mix(hashes[:-1] + np.uint64(3) * turned[1:])
    triple = mix(pair[:-1] + np.uint64(5) * turned[2:])
    near = line[1:] - line[:-1] < 2
    two, three = np.flatnonzero(near), np.flatnonzero(near[1:] & near[:-1])
    return np.concatenate((two, three)), np.concatenate((two + 1, three + 2)), np.concatenate((pair[two], triple[three]))


def line_ngrams(text: str) -> np.ndarray:
    """The distinct n-gram hashes of one line."""
    hashes, at = word_hashes(text.encode().lower().translate(_DIGITS), punctuation=False)
    return np.unique(ngrams(hashes, np.zeros(len(at), np.int64))[2])


_DIGITS = bytes.maketrans(b"123456789", b"000000000")


@dataclass
class Hits:
    """Known n-grams of some texts, in order of their first word.

    Lines are numbered through all texts, with one number left out between two texts.
    Places are word numbers that leap by more than ``REACH`` at a line without words.
    """

    rows: list[int]  # number of each text
    starts: list[int]  # its first line
    line: np.ndarray
    last_line: np.ndarray
    place: np.ndarray
    feature: np.ndarray


@dataclass
class LicenceModel:
    """Known n-grams, a weight per n-gram and family, and the n-grams of each notice."""

    families: list[str]
    known: np.ndarray
    maybe: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    notices: np.ndarray
    notice_family: np.ndarray
    temperature: float = 1.0

    def find(self, texts: Iterable[bytes | None]) -> Iterator[Hits]:
        """The known n-grams of all texts, some whole texts at a time."""
        rows: list[int] = []
        for numbers, offsets, slab in slabs(texts):
            if not rows or rows[-1] != numbers[0]:
                if rows:
                    yield self._hits(rows, starts, found)
                rows, starts, found, top = [], [], [], 0
                # The last two words of a slab, whose n-grams go on in the next one.
                tail = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            hashes, at = word_hashes(slab.lower().translate(_DIGITS), punctuation=False)
            breaks = np.flatnonzero(np.frombuffer(slab, np.uint8) == 10)
            begins = np.searchsorted(breaks, offsets) + np.arange(len(offsets)) + top
            line = np.searchsorted(breaks, at) + np.searchsorted(offsets, at, "right") - 1 + top
            top += len(breaks) + len(offsets) - 2
            fresh = int(bool(rows))
            rows += numbers[fresh:].tolist()
            starts += begins[fresh:].tolist()
            hashes, line = np.concatenate((tail[0], hashes)), np.concatenate((tail[1], line))
            if not len(line):
                continue
            leaps = np.cumsum(np.diff(line, prepend=line[0]) > 1) * (REACH + 1)
            place = np.arange(len(line)) + leaps + (tail[2][0] if len(tail[2]) else 0)
            tail = hashes[-2:], line[-2:], place[-2:]
            first, last, grams = ngrams(hashes, line)
            hit = self.maybe[(grams & np.uint64(0xFFFF)).astype(np.int64)]
            first, last, grams = first[hit], last[hit], grams[hit]
            feature = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
            real = self.known[feature] == grams
            found.append(np.stack((line[first[real]], line[last[real]], place[first[real]], feature[real])))
        if rows:
            yield self._hits(rows, starts, found)

    @staticmethod
    def _hits(rows: list[int], starts: list[int], found: list[np.ndarray]) -> Hits:
        hits = np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1)
        return Hits(rows, starts, *hits[:, np.argsort(hits[2], kind="stable")])

    def presence(self, paragraphs: list[str]) -> np.ndarray:
        """Which known n-grams each paragraph holds."""
        x = np.zeros((len(paragraphs), len(self.known)), np.float32)
        for hits in self.find(p.encode() for p in paragraphs):
            text = np.searchsorted(hits.starts, hits.line, "right") - 1
            x[np.array(hits.rows)[text], hits.feature] = 1
        return x

    def judge(self, hits: Hits) -> list[tuple[int, str, float, float]]:
        """First line, family, probability and overlap of every confirmed notice."""
        if not len(hits.line):
            return []
        lines, begin = np.unique(hits.line, return_index=True)
        end = np.append(begin[1:], len(hits.line))
        # A notice that starts on a line ends on it or on one that begins within reach of it.
        reach = np.searchsorted(hits.place, hits.place[end - 1] + REACH, "right")
        reach = end[np.searchsorted(begin, reach - 1, "right") - 1]
        total = np.zeros((len(hits.line) + 1, len(self.notices)), np.int32)
        np.cumsum(self.notices.T[hits.feature], axis=0, out=total[1:])
        enough = LEAST_OVERLAP * self.notices.sum(1)
        maybe = np.flatnonzero((total[reach] - total[begin] >= enough).any(1))
        stretches = []
        for i in maybe.tolist():
            last_line, feature = hits.last_line[begin[i] : reach[i]], hits.feature[begin[i] : reach[i]]
            for last in np.unique(last_line).tolist():
                found = self._name(np.unique(feature[last_line <= last]))
                if found:
                    stretches.append((int(lines[i]), last, *found))
                    if found[2] == 1:
                        break
        return best_apart(stretches)

    def _name(self, feature: np.ndarray) -> tuple[str, float, float] | None:
        """Family, probability and overlap of the notice with these n-grams, if it is one."""
        overlap = self.notices[:, feature].sum(1) / self.notices.sum(1)
        if overlap.max() < LEAST_OVERLAP:
            return None
        chance = softmax((self.bias + self.weights[feature].sum(0))[None] / self.temperature)[0]
        family = int(chance.argmax())
        close = float(overlap[self.notice_family == family].max(initial=0))
        if family == 0 or chance[family] < LEAST_PROBABILITY or close < LEAST_OVERLAP:
            return None
        return self.families[family], float(chance[family]), close


def best_apart(stretches: list[tuple[int, int, str, float, float]]) -> list[tuple[int, str, float, float]]:
    """Of stretches from a first to a last line, those without a common line whose overlaps add up to most."""
    ends, best = [-1], [(0.0, None, None)]
    for stretch in sorted(stretches, key=lambda s: s[1]):
        first, last, *_, overlap = stretch
        before = best[bisect_left(ends, first) - 1]
        gain = before[0] + overlap - LINE_GAIN * (last - first)
        if gain > best[-1][0]:
            ends.append(last)
            best.append((gain, before, stretch))
    out, at = [], best[-1]
    while at[2]:
        out.append((at[2][0], *at[2][2:]))
        at = at[1]
    return out[::-1]


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _vary(text: str, words: np.ndarray, rng: np.random.Generator) -> str:
    """A notice as it may appear: some words missing or replaced, others around it."""
    kept = [str(rng.choice(words)) if rng.random() < 0.05 else w for w in text.split() if rng.random() > 0.08]
    around = [[str(w) for w in rng.choice(words, rng.integers(0, 9))] for _ in range(2)]
    return " ".join(around[0] + kept + around[1])


def train_licences(ordinary: list[str], seed: int = 3) -> LicenceModel:
    """Learn the model from the notices and some ordinary paragraphs."""
    rng = np.random.default_rng(seed)
    families = [UNKNOWN, *sorted(NOTICES)]
    notices = [(i, t) for i, f in enumerate(families) for t in NOTICES.get(f, [])]
    each = [line_ngrams(t) for _, t in notices]
    known = np.unique(np.concatenate([*each, *map(line_ngrams, OTHER)]))
    maybe = np.zeros(1 << 16, bool)
    maybe[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
    shape = (len(known), len(families))
    model = LicenceModel(families, known, maybe, np.zeros(shape), np.zeros(shape[1]), np.array([np.isin(known, e) for e in each]), np.array([i for i, _ in notices]))
    # Ordinary paragraphs may hold notices or parts of wrapped ones; those would teach the wrong class.
    x = model.presence(ordinary)
    ordinary_x = x[(x @ model.notices.T.astype(np.float32) / model.notices.sum(1)).max(1, initial=0) < LEAST_OVERLAP / 2]
    words = np.array([w for t in [*ordinary[:500], *OTHER] for w in t.split()[:50]])
    samples = [(i, _vary(t, words, rng)) for i, t in [*notices, *((0, t) for t in OTHER)] for _ in range(60)]
    x = np.concatenate((model.presence([t for _, t in samples]), ordinary_x))
    y = np.eye(len(families), dtype=np.float32)[np.array([i for i, _ in samples] + [0] * len(ordinary_x))]
    order = rng.permutation(len(x))
    held, fit = order[: len(x) // 5], order[len(x) // 5 :]
    xf, yf = x[fit], y[fit]
    speed_w, speed_b = np.zeros(shape), np.zeros(shape[1])
    for _ in range(300):
        error = (softmax(xf @ model.weights.astype(np.float32) + model.bias) - yf) / len(xf)
        speed_w = 0.9 * speed_w - 2.0 * (xf.T @ error + 1e-5 * model.weights)
        speed_b = 0.9 * speed_b - 2.0 * error.sum(0)
        model.weights += speed_w
        model.bias += speed_b
    logits = x[held] @ model.weights + model.bias
    true = y[held].argmax(1)
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(held)), true] + 1e-12).mean() for t in np.geomspace(0.25, 4, 33)}
    model.temperature = float(min(loss, key=loss.get))
    return model


def fit_licences(docs: DataFrame) -> LicenceModel:
    """Train with a bounded sample of the corpus's own paragraphs, chosen by hash."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_SAMPLE_DOCUMENTS)
    lines = docs.join(F.broadcast(chosen.distinct()), "doc_id").select(F.explode(F.split("text", "\n")).alias("line"))
    rows = lines.filter("line <> ''").orderBy(F.xxhash64("line"), "line").limit(MAX_SAMPLE_PARAGRAPHS).collect()
    return train_licences([r.line for r in rows])


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per document: ``doc_id`` and its ``notices`` in order of their paragraph.

    Each notice has its ``paragraph`` (number of its first line, from 0), ``family``,
    ``probability`` and ``overlap`` with the closest notice of the family.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for hits in model.find(batch.column("text").to_pylist()):
                for line, family, probability, overlap in model.judge(hits):
                    text = bisect_right(hits.starts, line) - 1
                    found[hits.rows[text]].append({"paragraph": line - hits.starts[text], "family": family, "probability": probability, "overlap": overlap})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _NOTICES)], ["doc_id", "notices"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        scan, "doc_id long, notices array<struct<paragraph:long,family:string,probability:double,overlap:double>>"
    )


_NOTICES = pa.list_(pa.struct([("paragraph", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())]))
