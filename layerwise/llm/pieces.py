"""Encode texts exactly as a SentencePiece merge model (BPE) does, and decode them.

Such a model joins the best-ranked neighbours until none are left to join. The result
can be found from left to right instead: every prefix of a text has one last token,
namely the vocabulary entry ending there that the last token of the remaining prefix
tolerates as its neighbour. Two tokens tolerate each other if joining their characters
afresh gives the same two tokens. An automaton lists the entries that end at each
place, the table of last tokens grows by one entry a character, and the ids follow
from walking it backwards. The work is linear in the length of a text, however long
its words are.

No vocabulary entry reaches over the end of a word or a line, so words are encoded on
their own and a worker remembers the frequent ones. NULL texts count as empty.
"""

from __future__ import annotations

import functools
import re
from array import array
from itertools import filterfalse

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how the vocabulary writes a space
# A word with the spaces before it, spaces before a line end, or a line end.
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
# Inside the encoder a single character is its code point, and longer entries follow on.
_FIRST_ENTRY = 0x110000
_CODE_BITS = 21
# What a worker remembers at most: words of usual length, and pairs of tokens.
KNOWN_WORDS = 500_000
LONGEST_KNOWN = 64
KNOWN_PAIRS = 1_000_000
NEVER = float("inf")  # the rank of a join that no entry allows


class PieceEncoder:
    """The merge table, automaton and remembered words of one model."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        entries = range(self.library.get_piece_size())
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte)
        self.ids = {self.library.id_to_piece(i): i for i in entries if not any(kind(i) for kind in special)}
        probe = "éﬁ  ①\t x"
        if self.library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("the model changes texts before it encodes them, which this encoder does not do")
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in self.ids) or any(map(self.library.is_unused, entries)):
            raise ValueError("the model has entries that are unused or reach over the end of a word")
        self.rank = {piece: -self.library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.entries = list(self.rank)
        self.packed = {_FIRST_ENTRY + n: self._pack([self.ids[piece]]) for n, piece in enumerate(self.entries)}
        self.automaton = ahocorasick.Automaton()
        for n, piece in enumerate(self.entries):
            self.automaton.add_word(piece, (len(piece), _FIRST_ENTRY + n))
        self.automaton.make_automaton()
        self.joins = functools.cache(self._joins)
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return array("i", ids).tobytes()

    def _character(self, code: int) -> bytes:
        """The id of a single character, or of its bytes if the vocabulary lacks it."""
        character = chr(code)
        known = self.ids.get(character)
        found = [self.library.piece_to_id(f"<0x{b:02X}>") for b in character.encode()] if known is None else [known]
        return self.packed.setdefault(code, self._pack(found))

    def _token(self, code: int) -> str:
        return chr(code) if code < _FIRST_ENTRY else self.entries[code - _FIRST_ENTRY]

    def _joins(self, token: str) -> list[tuple[float, str, str]] | None:
        """Each join that forms a token: its rank, and the token's first and last part after it.

        None for an entry that no joins lead to.
        """
        parts, joins = [*token], []
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == NEVER:
                return None
            at = ranks.index(best)  # the leftmost of equals
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            joins.append((best, parts[0], parts[-1]))
        return [*joins, (NEVER, token, token)]

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether joining the characters of two tokens afresh leaves exactly these two.

        Both tokens form side by side, the better rank first. They are no neighbours if
        at some moment the best join is the one between them.
        """
        forming, beside = self.joins(left), self.joins(right)
        if forming is None or beside is None:
            return False
        end, start, i, j = left[-1], right[0], 0, 0
        while True:
            rank, other = forming[i][0], beside[j][0]
            between = self.rank.get(end + start, NEVER)
            if between < rank and between <= other:  # of equal ranks the leftmost comes first
                return False
            if rank <= other:
                if rank == NEVER:
                    return True
                end = forming[i][2]
                i += 1
            else:
                start = beside[j][1]
                j += 1

    def _word_ids(self, word: str) -> bytes:
        """The packed ids of a word, from the table of each prefix's last token."""
        last = list(map(ord, word))  # a prefix ends with its last character unless a longer entry fits
        sizes = [1] * len(word)
        pairs, settled = self.pairs, -1
        for end, (size, code) in self.automaton.iter(word):
            before = end - size
            if end == settled:
                continue
            if before >= 0:
                pair = last[before] << _CODE_BITS | code
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._neighbours(self._token(last[before]), self._token(code))
                if not fits:
                    continue
            last[end], sizes[end], settled = code, size, end
        found, at = [], len(word) - 1
        while at >= 0:
            found.append(self.packed.get(last[at]) or self._character(last[at]))
            at -= sizes[at]
        return b"".join(reversed(found))

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        if not text:
            return b""
        words = _WORD.findall(SPACE + text.replace(" ", SPACE))
        new = set(filterfalse(self.known.__contains__, words))
        self.known.update((word, self._word_ids(word)) for word in new)
        ids = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_KNOWN:
                del self.known[word]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs.clear()
        return ids


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(text: Column, model_file: str, end_id: int) -> Column:
    """The ids of every text by the model in ``model_file``, ``end_id`` last."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, end = _encoder(model), np.array([end_id], np.int32).tobytes()
        packed = [encoder.encode(t) + end for t in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
        values = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return encode(F.coalesce(text.cast("string"), F.lit("")))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that the model reads from every list of ids."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        library = _encoder(model).library
        # One row at a time, since a list of Python integers takes ten times the room of its ids.
        return pa.array([library.decode(row.values.to_numpy().tolist()) for row in lists], pa.string())

    return decode(ids)
