"""SentencePiece encoding with a table of prefixes, and decoding.

Byte-pair merging gives each prefix of a text one encoding, so its last token
is a function of the prefix alone. The encoder stores that token for every
prefix: among the vocabulary entries that end there, which an automaton lists,
it is the one that merging would leave standing next to the last token of the
prefix before it. The ids are then read backwards from the end of the text.
"""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.texts import Texts, per_text, read_table
from spokewise.llm.token_counts import load_model, read_model

SPACE = "▁"
#: Encodings that a Python process remembers, by the run of characters they belong to.
REMEMBERED = 300_000
#: Letters of the Latin, Greek and Cyrillic scripts, and all characters but these and the space mark.
LETTER, OTHER = (f"[{no}A-Za-zÀ-ÖØ-öø-ʯͰ-ԯḀ-ỿ{mark}]" for no, mark in (("", ""), ("^", SPACE)))


class Known(dict):
    """Ids of runs met before; others are encoded when asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, run: str) -> bytes:
        ids = self.encode(run)
        if len(run) <= 64:
            self[run] = ids
        return ids

    def trim(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()


class PieceEncoder:
    """Encodes texts as the library does for a byte-pair model without text normalisation."""

    def __init__(self, model: bytes):
        self.library = library = load_model(model)
        entries = [(i, library.id_to_piece(i)) for i in range(library.get_piece_size())
                   if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.score = {i: library.get_score(i) for i, _ in entries}
        self.id = {piece: i for i, piece in entries}
        self.piece = dict(entries)
        self.byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in entries:
            if len(piece) == 1 or self._halves(i):
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.runs = re.compile(self._runs([piece for _, piece in entries]))
        self.known = Known(self._encode_run)
        self.begin, self.end = (array("I", [i]).tobytes() for i in (library.bos_id(), library.eos_id()))

    @staticmethod
    def _runs(pieces: list[str]) -> str:
        """A pattern that cuts a text where no piece of the vocabulary crosses."""
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            return r"(?s:.+)"
        mixed = re.compile(f"{LETTER}{OTHER}|{OTHER}{LETTER}")
        if any(mixed.search(piece) for piece in pieces):
            return rf"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return rf"{SPACE}*(?:{LETTER}+|{OTHER}+)|{SPACE}+"

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge forms this one, or None if merging its characters ends otherwise."""
        if token not in self.halves:
            parts = [self.id.get(c, -1) for c in self.piece[token]]
            while len(parts) > 2:
                merged = [self.id.get(self.piece[a] + self.piece[b]) if a >= 0 and b >= 0 else None for a, b in zip(parts, parts[1:])]
                best = max((i for i, m in enumerate(merged) if m is not None), key=lambda i: (self.score[merged[i]], -i), default=None)
                if best is None:
                    break
                parts[best:best + 2] = [merged[best]]
            self.halves[token] = tuple(parts) if len(parts) == 2 and min(parts) >= 0 else None
        return self.halves[token]

    def _stand(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Their merges are undone, last one first. At each step the tokens that
        touch must not have a merge that would have come before the undone one;
        of equal merges the leftmost comes first.
        """
        a, b, undone, leftmost = left, right, -math.inf, False
        while True:
            merged = self.id.get(self.piece[a] + self.piece[b])
            if merged is not None and (self.score[merged] > undone or self.score[merged] == undone and leftmost):
                stands = False
                break
            inner_a, inner_b = (self._halves(x) if len(self.piece[x]) > 1 else None for x in (a, b))
            if inner_a is None and inner_b is None:
                stands = True
                break
            if inner_b is None or inner_a is not None and self.score[a] < self.score[b]:
                undone, leftmost, a = self.score[a], False, inner_a[1]
            else:
                undone, leftmost, b = self.score[b], True, inner_b[0]
        self.pairs[left, right] = stands
        return stands

    def _encode_run(self, run: str) -> bytes:
        """Ids of a run; `last` is the table of the token that ends each prefix."""
        pairs, stand = self.pairs, self._stand
        last: list[int | None] = [None] * len(run)
        sizes = [1] * len(run)
        for end, (size, token) in self.automaton.iter(run):
            if last[end] is None:
                # Nothing merges with a character outside the vocabulary, whose place stays empty.
                if end >= size and (before := last[end - size]) is not None:
                    stands = pairs.get((before, token))
                    if not (stand(before, token) if stands is None else stands):
                        continue
                last[end], sizes[end] = token, size
        ids: list[int] = []
        end = len(run) - 1
        while end >= 0:
            if last[end] is None:
                ids.extend(self.byte[b] for b in reversed(run[end].encode()))
            else:
                ids.append(last[end])
            end -= sizes[end]
        return array("I", ids[::-1]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text between the begin and end ids, as little-endian 32-bit integers."""
        runs = self.runs.findall(SPACE + text.replace(" ", SPACE)) if text else []
        ids = b"".join(map(self.known.__getitem__, runs))
        self.known.trim()
        return self.begin + ids + self.end

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def load_encoder(model: bytes) -> PieceEncoder:
    """The encoder, built once in each Python process."""
    return PieceEncoder(model)


def _per_encoding(docs: DataFrame, model: bytes, columns: Callable[[PieceEncoder, list[bytes]], dict[str, object]], schema: str) -> DataFrame:
    def measure(texts: Texts) -> dict[str, object]:
        encoder = load_encoder(model)
        return columns(encoder, [encoder.encode(texts.text(r)) for r in range(len(texts))])

    return per_text(docs, measure, schema)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """`ids` of each whole text with begin and end ids, and `decoded`, the text they stand for. Null text counts as empty."""
    def columns(encoder: PieceEncoder, encoded: list[bytes]) -> dict[str, object]:
        ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in encoded])])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
        return {"ids": ids, "decoded": [encoder.decode(x) for x in encoded]}

    return _per_encoding(docs, model, columns, "ids array<int>, decoded string")


def digest_encodings(docs: DataFrame, model: bytes) -> DataFrame:
    """`n_tokens` and SHA-256 digests of the ids and of the decoded text, to compare corpora without storing either."""
    def columns(encoder: PieceEncoder, encoded: list[bytes]) -> dict[str, object]:
        return {"n_tokens": np.array([len(x) // 4 for x in encoded], np.int64),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in encoded],
                "decoded_sha256": [hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in encoded]}

    return _per_encoding(docs, model, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Encoding of every document, as digests."""
    return digest_encodings(read_table(spark, root, "documents"), read_model())
