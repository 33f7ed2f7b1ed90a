"""Whole texts of an Arrow batch as one byte buffer, split into words at array speed.

Operators that count or hash words work on `Texts`: the UTF-8 bytes of many
documents side by side with the offset of each. Words are found by byte class,
and hashed by differences of one running sum, so that no Python code runs per
word. Slices of a few megabytes bound the memory; a document is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
HASH_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that holds for bytes in any of the inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


#: Bytes outside ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every character beyond ASCII.
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NOT_NEWLINE = ~byte_class((0x0A, 0x0A))
#: Bytes that begin a code point.
CODE_POINTS = ~byte_class((0x80, 0xBF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, so that any of them can pick a bucket."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


class Spans:
    """Byte spans of one kind in `Texts`, in order; `first[r]` to `first[r + 1]` are those of text r.

    They hold the bytes but not the `Texts`, which keep their words: two objects that
    hold each other would stay in memory until the garbage collector comes by.
    """

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = texts.data, starts, ends
        self.first = np.searchsorted(starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            begin = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, begin + HASH_BLOCK, "right")))
            data = self.data[begin:self.ends[j - 1]]
            n = max(HASH_BLOCK, 1 << len(data).bit_length()) if len(data) > HASH_BLOCK else HASH_BLOCK
            up, down = _powers(n)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
            s, e = self.starts[i:j] - begin, self.ends[i:j] - begin
            out[i:j] = (sums[e] - sums[s]) * down[s]
            i = j
        return mix(out)


class Texts:
    """Texts side by side: `data` holds their bytes, text r is `offsets[r]` to `offsets[r + 1]`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Texts of a string array; null counts as empty."""
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
        """(first row, texts) in runs of about `size` bytes; a longer text stands alone."""
        row = 0
        while row < len(self):
            last = max(row + 1, int(np.searchsorted(self.offsets, self.offsets[row] + size, "right")) - 1)
            yield row, Texts(self.data[self.offsets[row]:self.offsets[last]], self.offsets[row:last + 1] - self.offsets[row])
            row = last

    def take(self, rows: np.ndarray) -> Texts:
        """The texts of some rows, in the order given."""
        parts = [self.data[self.offsets[r]:self.offsets[r + 1]] for r in rows]
        return Texts(np.concatenate(parts) if parts else self.data[:0], np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64))

    def bytes_of(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()

    def text(self, row: int) -> str:
        return self.bytes_of(row).decode("utf-8", "replace")

    @cached_property
    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    def count(self, kind: np.ndarray) -> np.ndarray:
        """Bytes of a class in each text."""
        sums = np.concatenate([[0], np.cumsum(kind[self.data], dtype=np.int64)])
        return np.diff(sums[self.offsets])

    def spans(self, kind: np.ndarray) -> Spans:
        """Maximal runs of bytes of a class, none across two texts."""
        inside = kind[self.data]
        edges = np.unique(self.offsets[(self.offsets > 0) & (self.offsets < len(inside))])
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[edges], after[edges - 1] = False, False
        return Spans(self, np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1)

    @cached_property
    def words(self) -> Spans:
        """Words between ASCII white space."""
        return self.spans(NOT_SPACE)


def sum_by_text(spans: Spans, values: np.ndarray) -> np.ndarray:
    """Sum of a value for each span over the spans of each text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(sums[spans.first])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(fold: int, folds: int) -> Column:
    """Whether the checksum of a document's id puts it into the fold that training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def hashed_share(share: float) -> Column:
    """A filter for about a share of all documents, always the same ones, by a hash of their id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= int(share * (1 << 20))


def per_text(docs: DataFrame, measure: Callable[[Texts], dict[str, object]], schema: str, key: str = "doc_id") -> DataFrame:
    """One row for each document: its key and the columns that `measure` gives for its whole text.

    `measure` gets some megabytes of texts at a time and returns columns in the
    order of `schema`. Other columns of `docs` are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in Texts.of(batch.column(1)).slices():
                columns = {name: x if isinstance(x, pa.Array) else pa.array(x) for name, x in measure(texts).items()}
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *columns.values()], [key, *columns])

    return docs.select(key, "text").mapInArrow(run, f"{key} {kind}, {schema}")


def keep_texts(docs: DataFrame, keeps: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows of `docs` for whose whole text `keeps` holds, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in Texts.of(batch.column(at)).slices():
                yield batch.slice(first, len(texts)).filter(pa.array(keeps(texts)))

    return docs.mapInArrow(run, docs.schema)
