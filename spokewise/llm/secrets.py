"""Secrets in texts: three fixed patterns, and strings whose characters look drawn at random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long token counts as a secret
when the log-likelihood ratio of the two models favours random characters.
Everything runs as column expressions: no text leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.spans import apart_from, let, listed, number_of, replaced, spans_of
from spokewise.llm.texts import hashed_share, read_table

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 12
# A run of a class is matched whole, so asking for its least length finds the runs that are long enough.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET)
#: Mean log-likelihood ratio per character pair, in nats, from which a token counts as random.
RANDOM_FROM = 0.7


def pattern_spans(text: Column) -> Column:
    """Spans of the three fixed patterns, by start and then in the order of `KINDS`."""
    assigned = F.filter(spans_of(text, KINDS.index("assign"), ASSIGN), lambda s: F.char_length(F.regexp_extract(s["match"], ASSIGN, 1)) >= ASSIGN_LEAST)
    return F.array_sort(F.concat(assigned, spans_of(text, KINDS.index("access"), ACCESS), spans_of(text, KINDS.index("hex"), HEX)))


def random_spans(text: Column, known: Column, ratios: Column) -> Column:
    """Long tokens apart from the known spans whose characters look random rather than like an identifier."""
    def ratio(states: Column) -> Column:
        pairs = F.zip_with(states, F.slice(states, 2, F.size(states)), lambda a, b: F.element_at(ratios, (a - 1) * STATES + b))
        return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0))) / (F.size(states) - 1)

    def states(token: Column) -> Column:
        return F.transform(F.regexp_extract_all(token, F.lit("."), F.lit(0)), lambda c: F.position(c, F.lit(ALPHABET)))

    apart = apart_from(spans_of(text, KINDS.index("random"), TOKEN), known)
    return F.filter(apart, lambda s: let(states(s["match"]), ratio) >= RANDOM_FROM)


def labelled_tokens(docs: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """Tokens labelled `random` or not, from about `sample_docs` documents chosen by a hash of their id.

    Words of a document, alone and joined as in names of variables and paths,
    are ordinary; digests of its id in three alphabets stand for random strings.
    """
    sample = docs.filter(hashed_share(sample_docs / max(1, docs.count())))
    words = F.regexp_extract_all("text", F.lit("([A-Za-z]{2,})"), F.lit(1))
    names = F.transform(F.sequence(F.lit(1), F.size("words") - 2, F.lit(3)), lambda i: F.concat_ws("_", F.slice("words", i, 3)))
    ordinary = (sample.select(words.alias("words")).filter(F.size("words") >= 3)
                .select(F.explode(F.concat("words", names)).alias("token"), F.lit(False).alias("random")))
    digest = F.sha2(F.concat(F.lit("random-"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    random = sample.select(F.explode(F.array(digest, F.base64(F.unhex(digest)), F.upper(F.translate(digest, "0189", "wxyz")))).alias("token"), F.lit(True).alias("random"))
    return ordinary.unionByName(random)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary.

    `samples` has `token` and `random`. Only counts of pairs reach the driver, at
    most twice the square of the alphabet. Unseen pairs count as half a sighting.
    """
    pairs = samples.filter(F.char_length("token") > 1).select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("token") - 1), lambda i: F.substring("token", i, F.lit(2)))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.filter(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}

    def log_share(random: bool, a: str) -> list[float]:
        row = [counts.get((random, a + b), 0) + 0.5 for b in ALPHABET]
        return [math.log(x / sum(row)) for x in row]

    return [r - o for a in ALPHABET for r, o in zip(log_share(True, a), log_share(False, a))]


def with_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Each row of `docs` as the struct `doc`, with `text`, `base` spans of the patterns and `spans` with the random ones.

    Null text counts as empty. Keeping the row in a struct leaves its columns
    free to have any names.
    """
    table = F.split(F.lit(" ".join(f"{x:.5f}" for x in ratios)), " ").cast("array<double>")
    return (docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("base", pattern_spans(F.col("text")))
            .withColumn("spans", F.array_sort(F.concat("base", random_spans(F.col("text"), F.col("base"), table)))))


def redact_secrets(docs: DataFrame, ratios: list[float], mark: str = "[SECRET]") -> DataFrame:
    """`docs` with each secret in `text` replaced by a mark; overlapping spans share one. Null text stays null."""
    clean = F.when(F.size("spans") == 0, F.col("doc.text")).otherwise(replaced(F.col("text"), F.col("spans"), lambda s: F.lit(mark)))
    return (with_secrets(docs, ratios).withColumn("clean", clean)
            .select(*(F.col("clean").alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts by kind, and places as text and digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ratios = train_ratios(labelled_tokens(docs))

    return with_secrets(docs, ratios).select(
        "doc.doc_id", *(number_of("spans", KINDS, kind) for kind in KINDS[:3]), F.sha2(listed("base", KINDS), 256).alias("base_sha256"),
        listed("spans", KINDS).alias("spans"), number_of("spans", KINDS, "random"))
