"""How far the word use of each source strays from that of other sources and of its whole language.

Tasks count terms with Arrow's own kernels: lower-casing, splitting, dictionary
encoding and grouping run over whole columns, so only partial counts leave a
task. The merged counts are dealt into shards by term. A shard holds its terms
for all sources of a language side by side and adds up its part of every
divergence. All arithmetic is in integers, so the order of sums doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.texts import LOWER, Texts, byte_class, read_table
from spokewise.session import stored

#: Each byte as it stands in a term: A-Z in lower case, and a space for ASCII characters that aren't letters.
TERM_BYTES = np.where(byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)), LOWER, 0x20).astype(np.uint8)
#: Documents of a language that a term must occur in to be kept.
LEAST_DOCS = 3
#: Shares are counted in billionths.
SHARE_UNIT = 1_000_000_000
TOP_TERMS = 200
#: Distinct (group, term) counts that a task gathers before it sends them on.
COUNTS_AT_ONCE = 1 << 19
#: Counts in a shard of terms, and cells of a block of terms by sources.
SHARD_ROWS, BLOCK_CELLS = 1 << 18, 1 << 20


def _merged(counts: pa.Table) -> pa.Table:
    """One row for each `lang`, `source` and `term`, grouped by their numbers, which is several times faster than by strings."""
    coded = {name: counts[name].combine_chunks().dictionary_encode() for name in ("lang", "source", "term")}
    sums = pa.table({name: c.indices for name, c in coded.items()} | {name: counts[name] for name in ("n", "docs")})
    sums = sums.group_by(list(coded)).aggregate([("n", "sum"), ("docs", "sum")])
    return pa.table({name: c.dictionary.take(sums[name]) for name, c in coded.items()} | {"n": sums["n_sum"], "docs": sums["docs_sum"]})


def counted(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.Table:
    """`n` occurrences and `docs` documents of each term by `lang` and `source`."""
    texts = Texts.of(text)
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(texts.offsets)), pa.py_buffer(TERM_BYTES[texts.data]))
    terms = pc.ascii_split_whitespace(spaced)
    codes = pc.list_flatten(terms).dictionary_encode()
    each = pa.table({"row": pc.list_parent_indices(terms), "code": codes.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
    # Separators at either end of a text leave an empty string there.
    each = each.filter(pc.not_equal(each["code"], codes.dictionary.index("").as_py())).combine_chunks()
    row, code, n = (each[name].combine_chunks() for name in ("row", "code", "count_all"))
    return _merged(pa.table({"lang": lang.dictionary_encode().take(row), "source": source.dictionary_encode().take(row),
                             "term": pa.DictionaryArray.from_arrays(code, codes.dictionary), "n": n, "docs": np.ones(len(n), np.int64)}))


def term_counts(docs: DataFrame) -> DataFrame:
    """`lang`, `source`, `term`, `n` occurrences and `docs` documents over all of `docs`, nulls read as empty strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            lang, source, text = (pc.fill_null(c, "").cast(pa.large_string()) for c in batch.columns)
            for first, texts in Texts.of(text).slices():
                held.append(counted(*(c.slice(first, len(texts)) for c in (lang, source, text))))
                if len(held) > 1 and sum(map(len, held)) > COUNTS_AT_ONCE:
                    held = [_merged(pa.concat_tables(held))]
                    if len(held[0]) > COUNTS_AT_ONCE // 2:
                        yield from held.pop().cast(schema).to_batches()
        if held:
            yield from _merged(pa.concat_tables(held)).cast(schema).to_batches()

    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
    return (docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in billionths and at least 1."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)"), (total + terms).cast("decimal(20,0)")) + 1


def strays(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds to the divergence of shares p from q."""
    return (p - q) * (p - q) // q


def shard_sums(term: np.ndarray, source: np.ndarray, p: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Divergence of each source (row) from each other (column), summed over the terms of a shard.

    `term` numbers the terms from 0, `source` the sources; `absent` is each
    source's share for a term that it lacks. Terms that both sources lack all add
    the same, so only those that one of them has are looked at.
    """
    neither = strays(absent[:, None], absent[None, :])
    terms = int(term.max()) + 1 if len(term) else 0
    out, size = neither * terms, max(1, BLOCK_CELLS // len(absent))
    order = np.argsort(term, kind="stable")
    term, source, p = term[order], source[order], p[order]
    for first in range(0, terms, size):
        a, b = np.searchsorted(term, [first, first + size])
        shares = np.repeat(absent[None, :], min(size, terms - first), axis=0)
        has = np.zeros(shares.shape, bool)
        shares[term[a:b] - first, source[a:b]] = p[a:b]
        has[term[a:b] - first, source[a:b]] = True
        for i in range(len(absent)):
            rows = np.flatnonzero(has[:, i])
            own = shares[rows, i][:, None]
            out[i] += (strays(own, shares[rows]) - neither[i]).sum(axis=0)
            out[:, i] += np.where(has[rows], 0, strays(absent[None, :], own) - neither[:, i]).sum(axis=0)
    return out


def pair_sums(shares: DataFrame, groups: DataFrame, shards: int) -> DataFrame:
    """`lang`, `source`, `item` (another source) and `value`, the divergence of the first from the second over all kept terms."""
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "absent"))).alias("sources"))
    rows = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "term", "source", "p")

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        known = right["sources"].combine_chunks().values if len(right) else pa.array([], right.schema.field("sources").type.value_type)
        names, absent = known.field("source"), known.field("absent").to_numpy(zero_copy_only=False)
        if not len(left) or not len(names):
            return pa.table({"lang": pa.array([], pa.string()), "source": pa.array([], pa.string()), "item": pa.array([], pa.string()), "value": pa.array([], pa.int64())})
        term = left["term"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        sums = shard_sums(term, pc.index_in(left["source"], names).to_numpy().astype(np.int64), left["p"].to_numpy(), absent)
        i, j = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(i), pa.string()), "source": names.take(pa.array(i)).cast(pa.string()), "item": names.take(pa.array(j)).cast(pa.string()), "value": sums[i, j]})

    dealt = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "sources")
    return (rows.groupBy("lang", "shard").cogroup(dealt.groupBy("lang", "shard")).applyInArrow(run, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs: `lang`, `source`, `part`, `item`, `value` and `rank`.

    Part `pair` ranks the other sources of the language by how far this one's
    word use strays from theirs, part `term` the words that it uses more than the
    language as a whole, up to `top_terms`. Terms in fewer than `least_docs`
    documents of the language don't count. Null text, language and source count
    as empty strings; an empty table gives no rows.
    """
    spark = docs.sparkSession
    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    counts = stored(term_counts(docs), "term_counts")
    by_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).drop("docs")
    kept = stored(counts.join(by_term, ["lang", "term"]).select("lang", "source", "term", "n", "in_lang"), "kept_terms")
    langs = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("n")).groupBy("lang").agg(F.sum("n").alias("in_lang_total"), F.count("*").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").select(
        "lang", "source", "in_lang_total", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total")), "term_groups")
    known = groups.filter("terms > 0").withColumn("absent", share(F.lit(0), F.col("total"), F.col("terms")))
    shares = kept.join(known, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), share(F.col("in_lang"), F.col("in_lang_total"), F.col("terms")).alias("q"))

    sums = pair_sums(shares, known, max(1, -(-kept.count() // SHARD_ROWS)))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
             .join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    terms = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value"))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(terms.withColumn("rank", order).filter(F.col("rank") <= top_terms))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the documents' sources from each other and from their language."""
    return source_divergence(read_table(spark, root, "documents"))
