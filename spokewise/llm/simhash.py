"""Near-duplicate groups: documents whose SimHash fingerprints differ in few bits.

Meet in the middle: if two fingerprints differ in at most 2r bits, some value
lies within r bits of both. Each distinct fingerprint therefore goes to every
value within r bits of it, and fingerprints that meet at a value are compared.
Only the leading bits of those values pass through the shuffle; a task flips
the bits after them itself, so thousands of variants cost a few dozen rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.components import group_links
from spokewise.llm.texts import Texts, per_text, read_table
from spokewise.session import scratch_path

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Variants that a task holds at once.
VARIANTS_AT_ONCE = 1 << 21


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a lower-cased text: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest, lasts = xxhash.xxh64_intdigest, ends[-n:].tolist()
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), lasts)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and `fp`, the fingerprint of the whole text as a signed 64-bit integer; null text has none of its bits set."""
    def measure(texts: Texts) -> dict[str, np.ndarray]:
        lower = texts.lower
        return {"fp": np.array([fingerprint(lower.bytes_of(r), shingle_words) for r in range(len(texts))], np.uint64).view(np.int64)}

    return per_text(docs, measure, "fp long")


def flips(bits: int, most: int, low: int = 0) -> list[int]:
    """Masks of up to `most` (0 to 2) set bits among `bits` bits from bit `low` on, by number of bits."""
    one = [1 << (low + i) for i in range(bits)] if most else []
    two = [a | b for i, a in enumerate(one) for b in one[i + 1:]] if most > 1 else []
    return [0, *one, *two]


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of a[i] and b[i] one number, the smaller."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(group, up := group[group]):
            group[:] = up


def link_near(prints: np.ndarray, values: np.ndarray, left: np.ndarray, bits: int, group: np.ndarray, members: np.ndarray | None = None) -> None:
    """Join in `group` the fingerprints whose values meet when up to `left` of their low `bits` bits are flipped.

    A set whose variants exceed the bound is halved by its next bit; a value
    joins the half it isn't in at the cost of a flip.
    """
    members = np.arange(len(values)) if members is None else members
    if len(members) < 2:
        return
    width = [1, 1 + bits, 1 + bits + bits * (bits - 1) // 2]
    if bits and sum(w * int((left == k).sum()) for k, w in enumerate(width)) > VARIANTS_AT_ONCE:
        top = np.uint64(1 << (bits - 1))
        for side in (np.uint64(0), top):
            crossing = (values & top) != side
            near = ~crossing | (left > 0)
            link_near(prints, np.where(crossing, values ^ top, values)[near], (left - crossing)[near], bits - 1, group, members[near])
        return
    masks = np.array(flips(bits, 2), np.uint64)
    rows = [np.flatnonzero(left == k) for k in range(3)]
    met = np.concatenate([(values[r, None] ^ masks[None, :w]).ravel() for r, w in zip(rows, width)])
    ordered = np.sort(met)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, met), len(shared) - 1)
    kept = np.flatnonzero(shared[at] == met)
    order = kept[np.argsort(at[kept], kind="stable")]
    who = members[np.concatenate([np.repeat(r, w) for r, w in zip(rows, width)])[order]]
    same = at[order][1:] == at[order][:-1]
    a, b = who[1:][same], who[:-1][same]
    if np.any(np.bitwise_count(prints[a] ^ prints[b]) > MAX_DISTANCE):
        raise AssertionError("fingerprints met that lie further apart than twice the flips")
    _join(group, a, b)


def near_links(prints: DataFrame, n: int, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links `a`, `b` that connect the `n` distinct fingerprints `fp` which differ in at most `max_distance` bits (0, 2 or 4).

    All that meet at a value lie within the distance of each other, so a chain
    through them links them as well as all their pairs would. A task returns one
    link for each fingerprint that it could join to a smaller one.
    """
    if max_distance not in (0, 2, 4):
        raise ValueError("max_distance must be 0, 2 or 4")
    half = max_distance // 2
    lead = min(24, max(1, (n * 2081 // VARIANTS_AT_ONCE).bit_length()))
    rest = BITS - lead
    sent = prints.select("fp", F.explode(F.array(*map(F.lit, flips(lead, half)))).alias("mask")).select(
        "fp", F.shiftrightunsigned("fp", rest).bitwiseXOR(F.col("mask").cast("long")).alias("lead"))

    def met(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = np.sort(np.concatenate([b["fp"].to_numpy() for b in batches])).view(np.uint64)
        spent = np.bitwise_count((prints >> np.uint64(rest)) ^ np.uint64(key[0].as_py())).astype(np.int64)
        group = np.arange(len(prints))
        link_near(prints, prints & np.uint64((1 << rest) - 1), half - spent, rest, group)
        moved = np.flatnonzero(group != np.arange(len(prints)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[moved].view(np.int64)), pa.array(prints[group[moved]].view(np.int64))], ["a", "b"])

    return sent.groupBy("lead").applyInArrow(met, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Documents are linked when their fingerprints differ in at most
    `max_distance` bits; the component is the smallest `doc_id` reachable by
    links. Texts without words, null ones included, share the fingerprint zero.
    """
    spark = docs.sparkSession
    home = scratch_path(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{home}/documents")
    documents = spark.read.parquet(f"{home}/documents")
    documents.groupBy("fp").agg(F.min("doc_id").alias("first_doc")).write.parquet(f"{home}/prints")
    prints = spark.read.parquet(f"{home}/prints")
    roots = group_links(near_links(prints, prints.count(), max_distance))
    # Only groups of several fingerprints need the join by root; each print adds one row to it.
    grouped = prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "first_doc", F.coalesce("root", "fp").alias("root"))
    grouped.write.parquet(f"{home}/groups")
    grouped = spark.read.parquet(f"{home}/groups")
    components = grouped.join(grouped.groupBy("root").agg(F.min("first_doc").alias("component_id")), "root").select("fp", "component_id")
    return documents.join(components, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
