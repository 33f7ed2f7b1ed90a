"""Quality rules applied as a short-circuit cascade.

A rule looks at whole texts and says which to reject. Before the run, a small
sample of documents shows what each rule costs and how many texts it rejects;
rules then run in order of rejections per second, each only on texts that
passed the ones before it. The order changes the time, never the verdict: a
text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.texts import CODE_POINTS, NOT_NEWLINE, NOT_SPACE, Texts, byte_class, hashed_share, mix, per_text, read_table, sum_by_text

SYMBOLS = byte_class(*((ord(c), ord(c)) for c in "#*$%&|<>"))
UPPER = byte_class((0x41, 0x5A))
LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named test; `rejects` gives a boolean for each text."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def repeated_words(texts: Texts, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a run of `window` words found twice or more in that text."""
    words = texts.words
    n = len(words) - window + 1
    if n <= 0:
        return np.zeros(len(texts), np.int64)
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = keys * np.uint64(0x100000001B3) + words.hashes[i:i + n]
    whole = np.flatnonzero(words.rows[:n] == words.rows[window - 1:])
    found = whole[_repeated(mix(keys[whole]) ^ mix(words.rows[whole] + 1))]
    cover = np.zeros(len(words) + 1, np.int64)
    cover[found] += 1
    cover[found + window] -= 1
    return sum_by_text(words, np.cumsum(cover[:-1]) > 0)


def duplicate_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and those of them that equal an earlier line."""
    lines = texts.spans(NOT_NEWLINE)
    ink = np.concatenate([[0], np.cumsum(NOT_SPACE[texts.data], dtype=np.int64)])
    filled = ink[lines.ends] > ink[lines.starts]
    keys = lines.hashes[filled] ^ mix(lines.rows[filled] + 1)
    rows = lines.rows[filled]
    _, first = np.unique(keys, return_index=True)
    n = np.bincount(rows, minlength=len(texts))
    return n, n - np.bincount(rows[first], minlength=len(texts))


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The figures that the base rule and reports use, for every text."""
    return {
        "n_words": texts.words.per_text.astype(np.int64),
        "word_chars": texts.count(NOT_SPACE & CODE_POINTS),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": duplicate_lines(texts)[1].astype(np.int64),
        "n_repeat_words": repeated_words(texts).astype(np.int64),
    }


def _mostly_capitals(texts: Texts) -> np.ndarray:
    return texts.count(UPPER) * 2 > texts.count(LETTERS & CODE_POINTS)


def _one_word_fills_a_fifth(texts: Texts) -> np.ndarray:
    words = texts.words
    _, at, counts = np.unique(mix(words.rows + 1) ^ words.hashes, return_index=True, return_counts=True)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, words.rows[at], counts)
    return (most * 5 > words.per_text) & (words.per_text >= 40)


def _third_of_lines_repeat(texts: Texts) -> np.ndarray:
    n, again = duplicate_lines(texts)
    return again * 10 > n * 3


def _odd_word_length(texts: Texts) -> np.ndarray:
    chars, n = texts.count(NOT_SPACE & CODE_POINTS), texts.words.per_text
    return (chars > 15 * n) | (chars < 2 * n)


QUALITY_RULES: tuple[Rule, ...] = (
    Rule("symbols_for_every_third_word", lambda t: t.count(SYMBOLS) * 10 > t.words.per_text * 3),
    Rule("third_of_lines_repeat", _third_of_lines_repeat),
    Rule("mostly_capitals", _mostly_capitals),
    Rule("one_word_fills_a_fifth", _one_word_fills_a_fifth),
    Rule("words_too_long_or_short", _odd_word_length),
)


def rule_order(docs: DataFrame, rules: Sequence[Rule] = QUALITY_RULES, sample_docs: int = 2000) -> list[Rule]:
    """The rules by rejected texts per second, measured on about `sample_docs` documents chosen by a hash of their id."""
    sample = docs.filter(hashed_share(sample_docs / max(1, docs.count())))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, rule in enumerate(rules):
                for _, texts in Texts.of(batch.column(0)).slices():
                    began = time.perf_counter()
                    rejected = int(rule.rejects(texts).sum())
                    yield pa.RecordBatch.from_pydict({"rule": pa.array([i], pa.int32()), "seconds": [time.perf_counter() - began], "rejected": [rejected]})

    rows = (sample.select("text").mapInArrow(measured, "rule int, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    worth = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in rows}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0), i))]


def passes(texts: Texts, rules: Sequence[Rule], candidates: np.ndarray) -> np.ndarray:
    """Which texts no rule rejects; a rule only sees candidates that all rules before it let pass."""
    left = np.flatnonzero(candidates)
    for rule in rules:
        if not len(left):
            break
        left = left[~rule.rejects(texts.take(left))]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def quality_cascade(docs: DataFrame, rules: Sequence[Rule] = QUALITY_RULES) -> DataFrame:
    """`doc_id`, counts of each whole text, `base_failed` and `kept`, one row for each row of `docs`.

    The base rule rejects texts under 20 words and texts with over 30% of their
    words in repeated runs of eight; the cascade judges the others. Null text
    counts as empty and fails the base rule. An empty table gives an empty result.
    """
    ordered = rule_order(docs, rules)

    def measure(texts: Texts) -> dict[str, np.ndarray]:
        counts = text_counts(texts)
        failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
        return counts | {"base_failed": failed, "kept": passes(texts, ordered, ~failed)}

    return per_text(docs, measure, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_cascade(read_table(spark, root, "documents"))
