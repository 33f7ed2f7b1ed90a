"""The corpus pipeline stage by stage, with null and repeated ids, further columns and an empty table.

All texts, labels and credentials here are made up for the tests.
"""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, kept string, component_id long"
RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(3, 8))) for _ in range(800)]
ITEM = " ".join(RNG.choices(WORDS, k=40)) + "."


def text(n=120):
    return " ".join(RNG.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Documents of which some are toxic, copied, hold a benchmark item or a secret, lack an id or share one."""
    home = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text(), "a", 1) for i in range(60)]
    rows += [(i, f"{text(30)} vile rotten scum {text(30)} vile rotten scum", "a", 1) for i in range(60, 100)]
    rows += [(100, rows[3][1], "copy", 1), (101, f"{text()} {ITEM} {text()}", "item", 1), (102, text() + ' password = "Zx81kQp0Lm77Tr2v"', "secret", 1)]
    rows += [(None, rows[5][1], "no id", 1), (None, None, "no id", 1), (103, text(), "first", 1), (103, rows[7][1], "second", 1), (104, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{home}/documents.parquet")
    labels = [(i, 1, int(i >= 60)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{home}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{home}/benchmark.parquet")
    return home


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet")


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, docs, root):
    kept = corpus_pipeline.without_toxic(spark, docs, root)
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(60), *range(100, 104), 103, 104, None, None]


def test_one_document_of_each_group_stays(spark, docs, root):
    kept = corpus_pipeline.without_near_duplicates(spark, docs, root)
    assert kept.columns == docs.columns
    found = ids(kept)
    assert found.count(None) == 2 and 100 not in found and 3 in found and 104 in found
    assert found.count(103) <= 1 and set(range(60)) <= set(found)


def test_repeated_ids_leave_one_row(spark):
    rows = [(1, "b", "x", None), (1, "a", "y", None), (1, None, "z", None), (2, "c", None, 5), (None, "d", None, None)]
    kept = corpus_pipeline.one_row_an_id(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, kept.collect())) == [(1, None, "z", None), (2, "c", None, 5)]


def test_benchmark_and_secrets(spark, docs, root):
    assert ids(corpus_pipeline.without_benchmark(spark, docs, root)) == [i for i in ids(docs) if i != 101]
    clean = corpus_pipeline.without_secrets(spark, docs, root)
    assert clean.columns == docs.columns
    changed = docs.exceptAll(clean).collect()
    assert [r["doc_id"] for r in changed] == [102]
    assert clean.filter("doc_id = 102").first()["text"].endswith(' [SECRET]"')


def test_whole_run_and_empty_table(spark, docs, root, tmp_path_factory):
    encoded = corpus_pipeline.run(spark, root)
    found = ids(encoded)
    assert not {*range(60, 102)} & set(found) and {*range(60), 102, 104} <= set(found)
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
