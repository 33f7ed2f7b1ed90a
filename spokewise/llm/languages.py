"""Language of texts by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order. A document's
own list is compared with each profile: every n-gram adds how far its rank is
out of place, and the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.texts import Texts, held_out, per_text, read_table

UNKNOWN = "und"
LONGEST_GRAM = 4
PROFILE_SIZE = 400
WORD_EDGE = 1


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Lower-case code of each letter by code point, 0 for all else; no script has letters beyond the last entry."""
    codes = np.zeros(0x33000, np.uint64)
    for i in range(0x41, len(codes)):
        if chr(i).isalpha():
            codes[i] = ord(chr(i).lower()[0])
    return codes


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of 1 to 4 letters or word edges in a whole text, as integers, and how often each occurs."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    table = letter_codes()
    codes = np.where(points < len(table), table[np.minimum(points, len(table) - 1)], 0)
    edged = np.zeros(len(codes) + 2, np.uint64)
    edged[1:-1] = codes
    letter = edged != 0
    edged = edged[letter | np.concatenate([[False], letter[:-1]]) | np.concatenate([letter[1:], [False]])]
    if not len(edged):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    edge = edged == 0
    edged[edge] = WORD_EDGE
    grams, key, inner_edge = [edged[~edge]], edged, np.zeros(len(edged), bool)
    for n in range(2, LONGEST_GRAM + 1):
        key = key[:-1] | (edged[n - 1:] << np.uint64(16 * (n - 1)))
        inner_edge = inner_edge[:-1] | (edge[n - 2:-1] if n > 2 else False)
        grams.append(key[~inner_edge & ~(edge[:len(key)] & edge[n - 1:])])
    ordered = np.sort(np.concatenate(grams))
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[starts], np.diff(np.append(starts, len(ordered)))


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams in order; of equally frequent ones the smaller key comes first."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, docs_per_language: int = 2000, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The `size` most frequent n-grams of each `lang` in order of frequency.

    They are counted over about `docs_per_language` documents of each language,
    chosen by a hash of their id. Rows without text or language teach nothing.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    share = F.lit(docs_per_language) / F.col("n")
    chosen = labelled.join(F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("n"))), "lang").filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for lang in set(languages):
                texts = batch.column(1).filter(pa.array(languages == lang))
                for _, part in Texts.of(texts).slices():
                    grams, counts = gram_counts(" ".join(part.text(r) for r in range(len(part))))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    rows = (chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).filter(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """`lang_pred` and `score` of each whole text in `docs`.

    The score is the share of the largest possible distance by which the text is
    nearer. A text without a letter, or a null one, is `und` with score 0.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64).view(np.uint64))
    ranks = np.full((len(known) + 1, len(names)), PROFILE_SIZE)
    for i, name in enumerate(names):
        ranks[np.searchsorted(known, np.array(profiles[name], np.int64).view(np.uint64)), i] = np.arange(len(profiles[name]))

    def measure(texts: Texts) -> dict[str, object]:
        languages, scores = [], np.zeros(len(texts))
        for row in range(len(texts)):
            grams = ranked(*gram_counts(texts.text(row)))
            if not len(grams) or not names:
                languages.append(UNKNOWN)
                continue
            at = np.searchsorted(known, grams)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
            out_of_place = np.where(ranks[at] == PROFILE_SIZE, PROFILE_SIZE, np.abs(ranks[at] - np.arange(len(grams))[:, None])).sum(axis=0)
            best = int(out_of_place.argmin())
            languages.append(names[best])
            scores[row] = 1 - out_of_place[best] / (PROFILE_SIZE * len(grams))
        return {"lang_pred": languages, "score": scores}

    return per_text(docs, measure, "lang_pred string, score double")



def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one in five is held out from the profiles."""
    docs = read_table(spark, root, "documents")
    predicted = identify_languages(docs, learn_profiles(docs.filter(~held_out(0, 5))))
    return predicted.select("doc_id", held_out(0, 5).alias("held_out"), "lang_pred", "score")
