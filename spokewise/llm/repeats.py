"""Lines and sentences that repeat across documents.

Texts are cut into units at line ends and after sentence marks, since a passage
pasted into a paragraph shares no whole line with its source. Short units are
joined with their neighbours, so that lists and short sentences count as well.
Units are normalised and grouped by digest over the whole corpus; the earliest
occurrence stays and the others are removed, with their places in the original
text kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spokewise.llm.texts import WORD_BYTES, Spans, Texts, byte_class, mix, read_table
from spokewise.session import scratch_path

#: Passages with fewer words often repeat by chance, so they are never removed. With 7 words instead of 13, twice as
#: many documents lose text, but hardly a tenth more text goes.
LEAST_WORDS = 13
SENTENCE_ENDS = (ord("\n"), ord("."), ord("!"), ord("?"))
NOT_END = ~byte_class(*((c, c) for c in SENTENCE_ENDS))
#: Full stops, exclamation and question marks of East Asian scripts.
WIDE_ENDS = np.array([ord(c) for c in "\u3002\uff01\uff0e\uff1f\uff61"])
#: Scripts without spaces between words: first and last code point, and characters that count as a word.
UNSPACED = [(0x0E00, 0x0EFF, 4), (0x1000, 0x109F, 4), (0x1780, 0x17FF, 4), (0x3040, 0x30FF, 2), (0x3400, 0x9FFF, 2), (0xF900, 0xFAFF, 2), (0x20000, 0x3FFFF, 2)]
#: A word's length is counted in quarters.
QUARTERS = 4


def words_and_units(texts: Texts) -> tuple[Spans, np.ndarray, Spans]:
    """Words, the length of each in quarters of a word, and units between sentence ends.

    In scripts without spaces each character stands as a word of its own, and
    Thai and its kin, which have no full stop, end a unit at a space.
    """
    data = texts.lower.data
    at = np.flatnonzero(data >= 0xE0)
    lead, second, third = (data[at + i].astype(np.int64) for i in range(3))
    code = (lead & 15) << 12 | (second & 63) << 6 | third & 63
    wide = lead >= 0xF0
    code[wide] = (code[wide] & 0x7FFF) << 6
    per_word = np.zeros(len(at), np.int64)
    for low, high, n in UNSPACED:
        per_word[(code >= low) & (code <= high)] = n
    ends = at[np.isin(code, WIDE_ENDS)]
    after = at[per_word == 4] + 3
    after = after[after < len(data)]
    after = after[data[after] == ord(" ")]
    if len(ends) or len(after):
        data = data.copy()
        data[np.concatenate([ends, ends + 1, ends + 2, after])] = ord("\n")
    marked = Texts(data, texts.offsets)
    words, units = marked.spans(WORD_BYTES), marked.spans(NOT_END)
    alone = per_word > 0
    if not alone.any():
        return words, np.full(len(words), QUARTERS), units
    starts, stops = at[alone], at[alone] + 3 + wide[alone]
    split = Spans(marked, np.union1d(words.starts, np.concatenate([starts, np.setdiff1d(stops, words.ends)])),
                  np.union1d(words.ends, np.concatenate([stops, np.setdiff1d(starts, words.starts)])))
    lengths = np.full(len(split), QUARTERS)
    lengths[np.searchsorted(split.starts, starts)] = QUARTERS // per_word[alone]
    return split, lengths, units


def units_of(texts: Texts, least_words: int = LEAST_WORDS) -> dict[str, np.ndarray]:
    """Row, byte place and 128-bit digest of each unit with enough words.

    A shorter unit is joined with as many of those after it as it takes, and
    again with those before it. So any passage of whole units that is long enough
    is covered, whatever stands around it. The digest covers the words alone:
    ASCII case, punctuation and white space don't count.
    """
    words, lengths, units = words_and_units(texts)
    first = np.searchsorted(words.starts, units.starts)
    after = np.searchsorted(words.starts, units.ends)
    filled = after > first
    first, after, rows, ends = first[filled], after[filled], units.rows[filled], units.ends[filled]
    reached = np.concatenate([[0], np.cumsum(lengths)])
    before, through, each = reached[first], reached[after], np.arange(len(first))
    last = np.searchsorted(through, before + QUARTERS * least_words)
    start = np.searchsorted(before, through - QUARTERS * least_words, "right") - 1
    spans = np.concatenate([np.stack([each, last]), np.stack([start, each])], axis=1)
    spans = spans[:, (spans[0] >= 0) & (spans[1] < len(first))]
    spans = spans[:, rows[spans[0]] == rows[spans[1]]]
    begin, end = np.divmod(np.unique(spans[0] * len(first) + spans[1]), max(1, len(first)))
    first, after, rows, ends = first[begin], after[end], rows[begin], ends[end]
    digests = []
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        # A running sum of word hashes, each weighted by its place, gives every unit's hash by one difference.
        up = np.cumprod(np.full(len(words), factor, np.uint64))
        down = np.cumprod(np.full(len(words) + 1, pow(factor, -1, 1 << 64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up)])
        digests.append(mix((sums[after] - sums[first]) * down[first]).view(np.int64))
    return {"row": rows, "start": words.starts[first] - texts.offsets[rows], "end": ends - texts.offsets[rows], "digest": digests[0], "check": digests[1]}


def text_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """`doc_id`, `start`, `end` (bytes), `digest` and `check` of each unit in `docs`."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in Texts.of(batch.column(1)).slices():
                units = units_of(texts, least_words)
                ids = batch.column(0).take(pa.array(units.pop("row") + first))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, units.values())], ["doc_id", *units])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start long, end long, digest long, check long")


def repeated_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Units that occur earlier in the corpus: `doc_id`, `start`, `end`, `digest`, and `kept_doc_id` with the occurrence that stays.

    The earliest occurrence is the one with the smallest document id, then the
    smallest place. Repeats within one document count too, unless they overlap
    the occurrence that stays. Units of one document may overlap. Null texts have none.
    """
    spark = docs.sparkSession
    home = scratch_path(spark, "repeats")
    text_units(docs, least_words).write.parquet(f"{home}/units")
    units = spark.read.parquet(f"{home}/units")
    # Digests found twice are stored before they meet the units, and so are the few units left then. Each join
    # stands in a stage of its own, where Spark can split a unit that is very common.
    (units.groupBy("digest", "check").agg(F.count("*").alias("n")).filter("n > 1").select("digest", "check").write.parquet(f"{home}/digests"))
    units.join(spark.read.parquet(f"{home}/digests"), ["digest", "check"], "left_semi").write.parquet(f"{home}/repeated")
    repeated = spark.read.parquet(f"{home}/repeated")
    repeated.groupBy("digest", "check").agg(F.min(F.struct("doc_id", "start", "end")).alias("kept")).write.parquet(f"{home}/kept")
    return (repeated.join(spark.read.parquet(f"{home}/kept"), ["digest", "check"])
            .filter(~(F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("start") < F.col("kept.end"))))
            .select("doc_id", "start", "end", "digest", F.col("kept.doc_id").alias("kept_doc_id")))


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents that lose text: `doc_id`, the `text` left, and `removed`, the byte spans taken from the original.

    Each span names the document that keeps the unit. Documents without repeats
    aren't returned. Rows that share an id count as one document: what one of them
    keeps, none of them needs to keep again, and each loses only units that stand
    in its own text. Null ids count as one such document.
    """
    spans = (repeated_units(docs, least_words).groupBy(F.col("doc_id").alias("id"))
             .agg(F.array_sort(F.collect_set(F.struct("start", "end", "kept_doc_id", "digest"))).alias("removed")))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def disjoint(found: list[dict], own: set[tuple]) -> list[dict]:
        """The spans that are units of the text itself, without what an earlier one covers."""
        out, reached = [], 0
        for span in found:
            if span["end"] > reached and (span["start"], span["end"], span.pop("digest")) in own:
                out.append(span | {"start": max(span["start"], reached)})
                reached = span["end"]
        return out

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in Texts.of(batch.column(1)).slices():
                units = units_of(texts, least_words)
                edges = np.searchsorted(units["row"], np.arange(len(texts) + 1))
                places = list(zip(units["start"].tolist(), units["end"].tolist(), units["digest"].tolist()))
                removed = [disjoint(found, set(places[a:b])) for found, a, b in zip(batch.column(2).slice(first, len(texts)).to_pylist(), edges, edges[1:])]
                left = []
                for row, spans in enumerate(removed):
                    text, ends = texts.bytes_of(row), [0, *(s["end"] for s in spans)]
                    left.append(b"".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(text)])).decode())
                out = pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(left, pa.string()), pa.array(removed, spans_type)], ["doc_id", "text", "removed"])
                yield out.filter(pa.array([bool(spans) for spans in removed]))

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kept_doc_id", id_type)]))
    return (docs.select("doc_id", "text").join(spans, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "text", "removed")
            .mapInArrow(cut, f"doc_id {kind}, text string, removed array<struct<start:bigint,end:bigint,kept_doc_id:{kind}>>"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat text of earlier ones, without it."""
    return remove_repeats(read_table(spark, root, "documents"))
