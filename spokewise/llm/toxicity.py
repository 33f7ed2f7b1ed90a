"""Toxicity scores of a sparse logistic regression over hashed words and word pairs.

Follow-the-regularised-leader training gives each weight its own learning rate
and keeps most at exactly zero, so the model is a short list of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.texts import WORD_BYTES, Texts, hashed_share, held_out, keep_texts, mix, per_text, read_table

FEATURE_BITS = 22
EPOCHS = 3
TOXIC_FROM = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Weights other than zero by feature, at most one for each hash bucket, and a constant."""

    features: np.ndarray
    weights: np.ndarray
    constant: float


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash bucket of each word, pair of neighbours and pair with one word between, in lower case."""
    words = texts.lower.spans(WORD_BYTES)
    h, rows = words.hashes, words.rows
    out_rows, out = [rows], [h]
    for gap, salt in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        together = np.flatnonzero(rows[gap:] == rows[:-gap])
        out_rows.append(rows[together])
        out.append(mix(h[together] * np.uint64(salt) + h[together + gap]))
    return np.concatenate(out_rows), (np.concatenate(out) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit_weights(examples: list[np.ndarray], labels: np.ndarray, rate: float = 5.0, smooth: float = 1.0, l1: float = 6.0, l2: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and constant after some passes of FTRL-proximal updates over texts given as sets of features."""
    z, squares = np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(1 << FEATURE_BITS, np.float32)
    constant, constant_squares = 0.0, 0.0

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(squares)) / rate + l2))

    for _ in range(EPOCHS):
        for x, y in zip(examples, labels):
            w = weights(z[x], squares[x])
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, constant + float(w.sum()))))) - float(y)
            new = squares[x] + error * error
            z[x] += error - (np.sqrt(new) - np.sqrt(squares[x])) / rate * w
            squares[x] = new
            constant_squares += error * error
            constant -= rate / (smooth + math.sqrt(constant_squares)) * error
    return weights(z, squares), constant


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 12_000) -> ToxicityModel:
    """Fit on about `max_docs` labelled documents, chosen by a hash of their id.

    `labels` has `doc_id` and `toxic`; rows without either teach nothing. Each
    update needs the weights that the one before it left, so the examples, whose
    number is bounded, are trained on in one task.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = labels.count()
    # The sample's size bounds what is broadcast.
    chosen = F.broadcast(labels.filter(hashed_share(max_docs / max(1, n))))
    examples = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "toxic", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in Texts.of(batch.column(2)).slices():
                rows, found = text_features(texts)
                keys = np.unique(rows << FEATURE_BITS | found)
                ends = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
                sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(first, len(texts)) for i in range(2)] + [sets], ["doc_id", "toxic", "features"])

    def fit(table: pa.Table) -> pa.Table:
        features = table["features"].combine_chunks()
        ends, found = features.offsets.to_numpy(), features.values.to_numpy()
        order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
        weights, constant = fit_weights([found[ends[i]:ends[i + 1]] for i in order], table["toxic"].to_numpy()[order])
        kept = np.flatnonzero(weights)
        return pa.table({"feature": np.append(kept, -1), "weight": np.append(weights[kept].astype(float), constant)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    fitted = (examples.mapInArrow(features, f"doc_id {kind}, toxic int, features array<int>")
              .groupBy().applyInArrow(fit, "feature long, weight double").toPandas().sort_values("feature"))
    found, weights = fitted["feature"].to_numpy(np.int64), fitted["weight"].to_numpy(float)
    return ToxicityModel(found[found >= 0], weights[found >= 0], float(weights[found < 0].sum()))


def toxicity_of(texts: Texts, model: ToxicityModel) -> np.ndarray:
    """Score of each text; a feature counts once for each."""
    sums = np.zeros(len(texts))
    if len(model.features):
        rows, found = text_features(texts)
        known = np.zeros(1 << FEATURE_BITS, bool)
        known[model.features] = True
        weighted = known[found]
        keys = np.unique(rows[weighted] << FEATURE_BITS | found[weighted])
        weights = model.weights[np.searchsorted(model.features, keys & ((1 << FEATURE_BITS) - 1))]
        sums = np.bincount(keys >> FEATURE_BITS, weights, minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(sums + model.constant, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`score` from 0 to 1 of each whole text in `docs`. Null text counts as empty."""
    return per_text(docs, lambda texts: {"score": toxicity_of(texts, model)}, "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of `docs` that score below `toxic_from`, with all their columns."""
    return keep_texts(docs, lambda texts: toxicity_of(texts, model) < toxic_from)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one in three is held out from training."""
    docs = read_table(spark, root, "documents")
    model = train_toxicity(docs, read_table(spark, root, "labels").filter(~held_out(1, 3)))
    return score_toxicity(docs, model).select("doc_id", held_out(1, 3).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
