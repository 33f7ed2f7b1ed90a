"""From raw documents to encoded training text: the stages of the corpus pipeline in order.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns the documents for the next one; the last returns
encoded texts. `run` writes each stage's result to the shared folder and reads it
again, so that a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import contamination, pieces, secrets, simhash, texts, toxicity
from spokewise.llm.token_counts import read_model
from spokewise.session import scratch_path, stored


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, texts.read_table(spark, root, "labels")))


def one_row_an_id(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each id, of several the one with the least text. Rows without an id are left out."""
    ids = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id")
    # Stored, so that Spark sees how few they are and leaves the other texts where they are.
    ids = stored(ids, "repeated-ids")
    row = F.struct(*(c for c in docs.columns if c != "doc_id"))
    several = docs.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.coalesce("text", F.lit(""))).alias("row")).select("doc_id", "row.*")
    return docs.filter("doc_id IS NOT NULL").join(ids, "doc_id", "left_anti").select(docs.columns).unionByName(several.select(docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id are one document, of which one row stays. Rows without
    an id can't be told apart, so all of them stay.
    """
    known = one_row_an_id(docs)
    kept = simhash.near_duplicates(known).filter("doc_id = component_id").select("doc_id")
    return known.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_leaked(docs, texts.read_table(spark, root, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew where the documents have their number."""
    clean = secrets.redact_secrets(docs, secrets.train_ratios(secrets.labelled_tokens(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    return pieces.encode_texts(docs, read_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`."""
    docs = texts.read_table(spark, root, "documents")
    home = scratch_path(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{home}/{step}")
        docs = spark.read.parquet(f"{home}/{step}")
    return docs
