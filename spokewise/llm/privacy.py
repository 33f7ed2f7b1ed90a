"""Personal data in texts: identifiers by patterns, and words that give an identifier away.

How strongly a word reveals an identifier is estimated from the whole corpus: of
the information that the identifier carries, the word leaves as many bits open as
the negative logarithm of the share of its documents in which it stands near the
identifier. Words that leave too little open are generalised or removed wherever
they occur. Everything runs as column expressions: no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.spans import SPANS, apart_from, chunks_of, let, listed, number_of, piece, replaced, spans_of
from spokewise.llm.texts import read_table
from spokewise.session import stored

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "word")
# A match begins where a run of its first characters begins, or where the last match ended. Without this
# condition, and with runs that may shrink, a long run without a match would be searched once from each character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
AT_MOST_255 = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Code points on each side of an identifier in which words count as near it, and the shortest such word.
REACH, LEAST_LETTERS = 80, 3
#: Surroundings of their own in which a word must stand near an identifier, and the share of words that makes them so.
LEAST_PLACES, OWN_WORDS = 3, 0.25
#: A word of an identifier's surroundings is their own if at most this share of all of them, or none other, has it.
OWN_SHARE = 0.1
#: Bits of an identifier that a word may leave open to be generalised, and to be removed.
GENERALISE_BITS, REMOVE_BITS = 1.0, 0.2


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def identifier_spans(text: Column) -> Column:
    """Spans of the four patterns that hold a valid identifier, by start and then in the order of `KINDS`."""
    def spans(kind: str, pattern: str) -> Column:
        return spans_of(text, KINDS.index(kind), pattern)

    ips = F.filter(spans("ip", IP), lambda s: s["match"].rlike(rf"^{AT_MOST_255}(?:\.{AT_MOST_255}){{3}}$"))
    cards = F.filter(spans("card", CARD), lambda s: F.when(F.length(_digits(s["match"])).between(14, 19), passes_luhn(_digits(s["match"]))).otherwise(False))
    phones = F.filter(spans("phone", PHONE), lambda s: F.length(_digits(s["match"])).between(10, 15))
    return F.array_sort(F.concat(spans("email", EMAIL), ips, cards, phones))


def words_in(text: Column) -> Column:
    """Distinct lower-cased words that are long enough to tell something."""
    return F.array_distinct(F.filter(F.split(F.lower(text), BETWEEN_WORDS), lambda w: F.char_length(w) >= LEAST_LETTERS))


def identifiers_nearby(found: DataFrame) -> DataFrame:
    """`identifier`, and the `words` near it, for each span of `found` (`text`, `base`)."""
    def around(chunks: Column, size: Column) -> Column:
        def one(s: Column) -> Column:
            start, end = F.greatest(s["start"] - REACH, F.lit(0)), F.least(s["end"] + REACH, size)
            name = F.when(s["kind"] == KINDS.index("email"), F.lower(s["match"])).when(s["kind"] == KINDS.index("ip"), s["match"]).otherwise(_digits(s["match"]))
            # The first and the last word may be cut in two.
            left = F.when(start > 0, F.regexp_replace(piece(chunks, start, s["start"] - start), f"^{WORD}", "")).otherwise(piece(chunks, start, s["start"] - start))
            right = F.when(end < size, F.regexp_replace(piece(chunks, s["end"], end - s["end"]), f"{WORD}$", "")).otherwise(piece(chunks, s["end"], end - s["end"]))
            return F.struct(F.concat_ws(":", s["kind"], name).alias("identifier"), words_in(F.concat_ws(" ", left, right)).alias("words"))
        return F.transform("base", one)

    size = F.char_length("text").cast("long")
    return (found.filter(F.size("base") > 0).select("row", F.explode(let(chunks_of(F.col("text")), lambda chunks: around(chunks, size))).alias("at"))
            .select("row", "at.identifier", "at.words"))


def revealing_words(found: DataFrame) -> DataFrame:
    """`word` and the least `bits` that it leaves open of any identifier, where these are at most `GENERALISE_BITS`.

    A word must stand near the identifier in several surroundings that differ from
    most others in a good part of their words. So texts that were copied, however
    often and with whatever small changes, count as little as one.
    """
    near = stored(identifiers_nearby(found).select("identifier", "row", F.explode("words").alias("word")).distinct(), "near-identifiers")
    often = near.select("identifier", "row").distinct().groupBy("identifier").agg(F.count("*").alias("sightings")).filter(F.col("sightings") >= LEAST_PLACES)
    near = near.join(stored(often, "identifiers"), "identifier")
    shared = near.groupBy("identifier", "word").agg(F.count("*").alias("docs"))
    is_own = F.col("docs") <= F.greatest(F.lit(1), OWN_SHARE * F.col("sightings"))
    places = (near.join(shared, ["identifier", "word"]).groupBy("identifier", "row").agg(F.avg(is_own.cast("int")).alias("own"))
              .filter(F.col("own") >= OWN_WORDS).select("identifier", "row"))
    pairs = (near.join(places, ["identifier", "row"], "left_semi").groupBy("identifier", "word").agg(F.count("*").alias("places"))
             .filter(F.col("places") >= LEAST_PLACES).join(shared, ["identifier", "word"]))
    corpus = found.select(F.explode(words_in(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("all_docs"))
    return (stored(pairs, "telling-words").join(corpus, "word").groupBy("word").agg(F.min(F.greatest(F.lit(0.0), F.log2(F.col("all_docs") / F.col("docs")))).alias("bits"))
            .filter(F.col("bits") <= GENERALISE_BITS))


def with_identifiers(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as the struct `doc`, with `text` and `base`, the spans of the patterns. Null text counts as empty."""
    return (docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("base", identifier_spans(F.col("text"))).withColumn("row", F.struct(F.col("doc.doc_id").alias("id"), F.xxhash64("text").alias("hash"))))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as `doc` with `text`, `base` and `spans`, which adds words that give an identifier away.

    `removed` has the words among them that leave next to nothing open. Rows
    that share id and text get the same spans.
    """
    found = with_identifiers(docs)
    words = stored(revealing_words(found), "revealing-words")
    held = (found.select("row", F.explode(words_in(F.col("text"))).alias("word")).join(words, "word")
            .groupBy("row").agg(F.collect_set("word").alias("words"), F.collect_set(F.when(F.col("bits") <= REMOVE_BITS, F.col("word"))).alias("removed")))
    held = held.withColumnRenamed("row", "held_row")
    told = F.filter(spans_of(F.col("text"), KINDS.index("word"), WORD), lambda s: F.array_contains("words", F.lower(s["match"])))
    spans = F.when(F.col("words").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", apart_from(told, F.col("base")))))
    return found.join(held, F.col("row").eqNullSafe(F.col("held_row")), "left").select("doc", "text", "base", spans.cast(SPANS).alias("spans"), "removed")


def hide_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` without personal data in `text`.

    Identifiers are replaced by their kind, revealing words by `[name]` where
    they begin with a capital, `[number]` where they hold a digit and `[word]`
    elsewhere, or by nothing where they leave next to nothing open. Null text stays null.
    """
    def mark(span: Column) -> Column:
        word = span["match"]
        general = F.when(word.rlike("[0-9]"), "[number]").when(F.left(word, F.lit(1)) != F.lower(F.left(word, F.lit(1))), "[name]").otherwise("[word]")
        kind = F.element_at(F.array(*(F.lit(f"[{k}]") for k in KINDS)), span["kind"] + 1)
        return F.when(span["kind"] < KINDS.index("word"), kind).when(F.array_contains("removed", F.lower(word)), "").otherwise(general)

    clean = F.when(F.size("spans") == 0, F.col("doc.text")).otherwise(replaced(F.col("text"), F.col("spans"), mark))
    return (with_personal_data(docs).withColumn("clean", clean)
            .select(*(F.col("clean").alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns)))


def document_privacy(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts by kind, and places as text and digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_personal_data(docs).select(
        "doc.doc_id", *(number_of("spans", KINDS, kind) for kind in KINDS[:4]), F.sha2(listed("base", KINDS), 256).alias("base_sha256"),
        listed("spans", KINDS).alias("spans"), number_of("spans", KINDS, "word"))
