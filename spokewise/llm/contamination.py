"""Benchmark passages in documents, found by latent semantic retrieval.

Items and windows of documents are TF-IDF vectors over the benchmark's words. A
randomised SVD of passages gives a latent space in which stretches of text are
compared with items. An item is then checked word by word where a stretch covers
as much of its vector as any leak must, whatever words stand around it. A passage
counts as leaked when most of the item's words appear in order, or, for a
paraphrase, when a good part does and the words of its answer are there too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.texts import SLICE_BYTES, WORD_BYTES, Spans, Texts, keep_texts, read_table

WINDOW, STRIDE = 32, 16
#: Words of a stretch compared with the items, and from one stretch to the next.
STRETCH, STEP = 128, 64
#: Words of a passage from which the latent space is learnt.
PASSAGE = 512
#: Part of a leak's least cover that the latent space is sure to keep.
KEPT_COVER = 0.9
#: Shares of an item's words, in order, that make a copy and, with the answer's words, a paraphrase.
COPY_FROM, PARAPHRASE_FROM, ANSWER_FROM = 0.8, 0.6, 0.8
#: Items with fewer words count only when the words stand side by side.
SHORT_ITEM = 8
#: Items searched for in one pass; the latent space has a dimension for each and some to spare.
ITEMS_AT_ONCE, SPARE_RANK = 500, 32
#: Words of the vocabulary whose part of a matrix is added up in one task.
WORDS_AT_ONCE = 128


@dataclass(frozen=True)
class Item:
    """A benchmark item's id, and the hashes of its words and of its answer's."""

    id: object
    words: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class Index:
    """What a task needs to search: vocabulary, word weights and the items' latent vectors over the words."""

    items: list[Item]
    vocabulary: np.ndarray
    idf: np.ndarray
    rarest: float
    likeness: np.ndarray
    least: np.ndarray

    @cached_property
    def gain(self) -> np.ndarray:
        """The most that each word, and last a word outside the vocabulary, can add to a product as a share of the item's least."""
        return np.append(self.idf[:-1] * (self.likeness / self.least).max(axis=1).clip(0), 0)

    def places(self, words: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, or its length for others."""
        at = np.searchsorted(self.vocabulary, words)
        return np.where(self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == words, at, len(self.vocabulary))


def words_of(texts: Texts) -> Spans:
    return texts.lower.spans(WORD_BYTES)


def read_items(benchmark: DataFrame) -> list[Item]:
    """Items with words. The answer is the column of that name, else the last sentence of the text."""
    items = []
    for row in benchmark.collect():
        text = row["text"] or ""
        answer = row["answer"] if "answer" in benchmark.columns else text.strip().rstrip(".!?").replace("!", ".").replace("?", ".").rpartition(".")[2]
        words, answer = (words_of(Texts.of(pa.array([x or ""]))).hashes for x in (text, answer))
        if len(words):
            items.append(Item(row["item_id"], words, np.unique(answer)))
    return items


def document_frequency(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word of a sorted vocabulary occurs, over all of `docs`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, texts in Texts.of(batch.column(0)).slices():
                words = words_of(texts)
                at = np.searchsorted(vocabulary, words.hashes)
                known = np.flatnonzero(vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hashes)
                once = np.unique(words.rows[known] * len(vocabulary) + at[known])
                n[:-1] += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": np.flatnonzero(n), "n": n[n > 0]})

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(vocabulary), np.int64)
    out[found["word"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def added(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all tasks' products for one block of words."""
    total, squares = 0.0, 0.0
    for batch in batches:
        squares += sum(batch["squares"].to_pylist())
        for product in batch["product"]:
            total = total + np.frombuffer(product.as_buffer(), np.float32).astype(float)
    yield pa.RecordBatch.from_pydict({"first": pa.array([key[0].as_py()], pa.int32()), "squares": [squares], "product": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def latent_space(docs: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, items: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Orthonormal columns that span the main directions of the TF-IDF vectors of all passages in `docs` and of the items.

    Randomised SVD: random vectors are multiplied by the passages and back a few
    times. Tasks hold only their part of the passages and give a matrix of words by
    rank. These are added up in blocks of words by other tasks, so that the driver
    gets one matrix, which it makes orthogonal. The items weigh as much
    as all passages together, so that the space keeps what tells them apart.
    """
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((items.shape[1], min(rank, items.shape[1]))))[0].astype(np.float32)
    for step in range(rounds):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            weighted, out, squares = idf[:, None] * basis, np.zeros_like(basis), 0.0
            for batch in batches:
                for _, texts in Texts.of(batch.column(0)).slices():
                    words = words_of(texts)
                    at = np.searchsorted(vocabulary, words.hashes)
                    known = np.flatnonzero(vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hashes)
                    starts, _ = windows_of(words, PASSAGE, PASSAGE)
                    passage, inside = np.divmod(np.unique((np.searchsorted(starts, known, "right") - 1) * len(vocabulary) + at[known]), len(vocabulary))
                    squares += float((idf[inside].astype(float) ** 2).sum())
                    for one in np.split(inside, np.flatnonzero(np.diff(passage)) + 1):
                        out[one] += weighted[one].sum(axis=0)
            out *= idf[:, None]
            if squares:
                firsts = range(0, len(out), WORDS_AT_ONCE)
                yield pa.RecordBatch.from_pydict({"first": pa.array(firsts, pa.int32()), "squares": [squares, *[0.0] * (len(firsts) - 1)],
                                                  "product": pa.array([out[i:i + WORDS_AT_ONCE].tobytes() for i in firsts], pa.binary())})

        products = docs.select("text").mapInArrow(multiply, "first int, squares double, product binary").groupBy("first").applyInArrow(added, "first int, squares double, product binary")
        total, squares = np.zeros_like(basis), 0.0
        for row in products.collect():
            part = np.frombuffer(row["product"], np.float32).reshape(-1, basis.shape[1])
            total[row["first"]:row["first"] + len(part)] = part
            squares += row["squares"]
        weight = max(1.0, squares / max(1e-9, float((items ** 2).sum())))
        basis = np.linalg.qr(total + weight * (items.T @ (items @ basis)))[0].astype(np.float32)
    return basis


def windows_of(words: Spans, size: int = WINDOW, step: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of overlapping windows, none across two texts."""
    n = -(-words.per_text // step)
    first = np.repeat(words.first[:-1], n)
    starts = first + step * (np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n))
    return starts, np.minimum(starts + size, np.repeat(words.first[1:], n))


def least_cover(item: Item, weights: np.ndarray) -> float:
    """Least share of an item's squared vector that lies in some stretch of a passage which counts as leaked.

    `weights` has the weight of each of the item's words. The words that a leak
    may lack are taken to be the heaviest, and a long item to be spread evenly
    over the stretches that it needs.
    """
    def lightest(squares: np.ndarray, n: int) -> float:
        return float(np.sort(squares)[:max(0, n)].sum())

    words, first, place, times = np.unique(item.words, return_index=True, return_inverse=True, return_counts=True)
    squares = weights[first].astype(float) ** 2
    each, n = (squares / times)[place], len(item.words)
    least = total = float(squares.sum())
    if n >= SHORT_ITEM:
        least = lightest(each, math.ceil(COPY_FROM * n - 1e-9))
        if len(item.answer):
            answer, said = np.isin(words, item.answer), np.isin(item.words, item.answer)
            needed, lacking = math.ceil(PARAPHRASE_FROM * n - 1e-9), len(item.answer) - int(answer.sum())
            answered = lightest(squares[answer], math.ceil(ANSWER_FROM * len(item.answer) - 1e-9) - lacking)
            least = min(least, max(lightest(each, needed), answered + lightest(each[~said], needed - int(said.sum()))))
    return least / max(total, 1e-9) / math.ceil((n + STEP - 1) / STRETCH)


def build_index(docs: DataFrame, items: list[Item]) -> Index:
    """Word weights over all documents, and the latent space of the items and of all passages."""
    vocabulary = np.unique(np.concatenate([item.words for item in items]))
    n = docs.count()
    idf = np.log((n + 2) / (document_frequency(docs, vocabulary) + 1)).astype(np.float32)
    vectors = np.zeros((len(items), len(vocabulary)), np.float32)
    for i, item in enumerate(items):
        at = np.searchsorted(vocabulary, np.unique(item.words))
        vectors[i, at] = idf[at]
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    vectors /= lengths[:, None]
    basis = latent_space(docs, vocabulary, idf, vectors, len(items) + SPARE_RANK)
    # A stretch's product with an item of unit length is the share of the item that it covers, times the item's length.
    cover = np.array([least_cover(item, idf[np.searchsorted(vocabulary, item.words)]) for item in items])
    least = np.maximum(KEPT_COVER * cover * lengths, 1e-9).astype(np.float32)
    return Index(items, vocabulary, np.append(idf, np.float32(np.log(n + 2))), float(np.log(n + 2)), basis @ (basis.T @ vectors.T), least)


def words_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with a row of the usual table held in the bits of one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b.tolist():
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


def share_leaked(item: Item, passage: np.ndarray) -> float:
    """Share of the item's words that the passage has in order, or 0 if that is no leak."""
    if len(item.words) < SHORT_ITEM:
        runs = np.lib.stride_tricks.sliding_window_view(passage, len(item.words)) if len(passage) >= len(item.words) else np.zeros((0, 1))
        return float(bool((runs == item.words).all(axis=1).any()))
    share = words_in_order(item.words, passage) / len(item.words)
    answered = share >= PARAPHRASE_FROM and len(item.answer) and np.isin(item.answer, passage).mean() >= ANSWER_FROM
    return share if share >= COPY_FROM or answered else 0.0


def leaks_in(texts: Texts, index: Index) -> dict[tuple[int, int], tuple[float, float]]:
    """Cosine and share of words in order for each text and item, by their numbers, where the item leaked."""
    words = words_of(texts)
    at = index.places(words.hashes)
    known = at < len(index.vocabulary)
    # No item gains more from a word than this, so a stretch with too little needs no comparison.
    gains = np.concatenate([[0.0], np.cumsum(index.gain[at], dtype=float)])
    starts, ends = windows_of(words, STRETCH, STEP)
    within = gains[ends] - gains[starts] >= 1 - 1e-4

    def passage(start: int, end: int, i: int) -> np.ndarray:
        row, around = int(words.rows[start]), len(index.items[i].words)
        return words.hashes[max(int(words.first[row]), start - around):min(int(words.first[row + 1]), end + around)]

    def cosine(start: int, end: int, i: int) -> float:
        inside = np.unique(at[start:end][known[start:end]])
        others = len(np.unique(words.hashes[start:end][~known[start:end]]))
        weights = index.idf[inside]
        return float(weights @ index.likeness[inside, i] / max(1e-9, float(np.sqrt(weights @ weights + others * index.rarest ** 2))))

    found: dict[tuple[int, int], tuple[float, float]] = {}
    for start, end in zip(starts[within].tolist(), ends[within].tolist()):
        inside = np.unique(at[start:end][known[start:end]])
        for i in np.flatnonzero(index.idf[inside] @ index.likeness[inside] >= index.least).tolist():
            # What the whole stretch lacks, none of its windows has.
            if not share_leaked(index.items[i], passage(start, end, i)):
                continue
            for first in range(start, end, STRIDE):
                last = min(first + WINDOW, int(words.first[words.rows[start] + 1]))
                if (share := share_leaked(index.items[i], passage(first, last, i))) > 0:
                    best = found.get((int(words.rows[start]), i), (0.0, 0.0))
                    found[int(words.rows[start]), i] = max(best[0], cosine(first, last, i)), max(best[1], share)
    return found


def item_blocks(benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> Iterator[list[Item]]:
    """The benchmark's items in blocks of about `at_once`, dealt by a hash of text and id."""
    n = max(1, -(-benchmark.count() // at_once))
    for i in range(n):
        if items := read_items(benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i)):
            yield items


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`doc_id`, `item_id`, `cosine` and `share` of words in order for each benchmark item found in a document.

    `benchmark` has `item_id`, `text` and perhaps `answer`. Documents without a
    leak have no row; null and empty texts or items never match.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, share double"

    def search(index: Index) -> DataFrame:
        ids = pa.array([item.id for item in index.items])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, texts in Texts.of(batch.column(1)).slices(SLICE_BYTES):
                    leaks = leaks_in(texts, index)
                    rows, items = ([key[i] for key in leaks] for i in (0, 1))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(np.array(rows, np.int64) + first)), ids.take(pa.array(items, pa.int64())),
                        pa.array([x for x, _ in leaks.values()], pa.float64()), pa.array([x for _, x in leaks.values()], pa.float64())], ["doc_id", "item_id", "cosine", "share"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = [search(build_index(docs, items)) for items in item_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns."""
    def keeps(index: Index, texts: Texts) -> np.ndarray:
        clean = np.ones(len(texts), bool)
        clean[[row for row, _ in leaks_in(texts, index)]] = False
        return clean

    kept = docs
    # All indexes are built from the documents as they came, which are then read once for all of them.
    for index in [build_index(docs, items) for items in item_blocks(benchmark)]:
        kept = keep_texts(kept, partial(keeps, index))
    return kept


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
