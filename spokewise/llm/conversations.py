"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

Each turn becomes one sign for its role and fault, so a conversation is a short
signature that many others share. The signatures form an automaton minimised
from their ends: conversations that end alike share the nodes of that ending.
A node holds, for each state of the grammar, the cheapest edits of all turns
from there on. They are found once per node, however many conversations pass it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spokewise.session import stored

SPACE = " \t\n\x0b\f\r"
FAULTS = ("none", "blank", "duplicate", "truncated")
ROLES = "sua"
#: Signs of a turn: a letter for each initial of a role (or another one) and fault.
FIRST_SIGN = ord("A")
#: Costs of the edits. A truncated turn that stays costs as much as a new one.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where a conversation stands: at its start, or after a turn of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: An edit of a turn takes so many characters: turns inserted before it, what becomes of it, and turns inserted after it.
EDIT_WIDTH = 5
#: Turns in a block of neighbouring rows, as a power of two.
BLOCK_BITS = 12


@dataclass(frozen=True)
class Node:
    """What is left of a conversation: for each state, the least cost, the edit of the next turn and the state after it."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]
    after: tuple[int, ...]


#: No turn is left: a conversation may end at its start or after the assistant, else turns are inserted.
END = Node((0, 2 * INSERT, INSERT, 0), ("", "ua", "a", ""), (START, ASSISTANT, ASSISTANT, ASSISTANT))


def before(sign: str, rest: Node) -> Node:
    """The node of a turn followed by `rest`. Of edits that cost the same, those with the least initials win."""
    role, fault = divmod(ord(sign) - FIRST_SIGN, len(FAULTS))
    lost = FAULTS[fault] in ("blank", "duplicate")
    extra = TRUNCATED if FAULTS[fault] == "truncated" else 0

    def own(state: int) -> Iterator[tuple[int, str, str, int]]:
        """Cost, initial, edit and next state of each edit of the turn itself."""
        yield DELETE + rest.costs[state], "D", "D", state
        if lost:
            return
        wanted = ASSISTANT if state == USER else USER
        if role + 1 == wanted or (role + 1 == SYSTEM and state == START):
            yield extra + rest.costs[role + 1], "K", "K", role + 1
        yield REROLE + extra + rest.costs[wanted], "R", "A" if wanted == ASSISTANT else "U", wanted

    best = []
    for state in range(4):
        options, inserted, at = [], "", state
        for n in range(3):
            options += [(INSERT * n + cost, "I" * n + initial, inserted + edit, after) for cost, initial, edit, after in own(at)]
            inserted, at = (inserted + "a", ASSISTANT) if at == USER else (inserted + "u", USER)
        best.append(min(options))
    return Node(tuple(b[0] for b in best), tuple(b[2] for b in best), tuple(b[3] for b in best))


class Endings:
    """The automaton of conversations' endings. They must come in order, so that only the path to the last one is held."""

    def __init__(self):
        self.last, self.path = "", [END]

    def repair(self, signature: str) -> tuple[int, str]:
        """Least cost and the edits of a conversation."""
        ending, last, path = signature[::-1], self.last, self.path
        shared = next((i for i, (a, b) in enumerate(zip(last, ending)) if a != b), min(len(last), len(ending)))
        del path[shared + 1:]
        for sign in ending[shared:]:
            path.append(before(sign, path[-1]))
        self.last = ending
        edits, state = [], START
        for node in path[:0:-1]:
            edits.append(f"{node.edits[state][:-1]:>2}{node.edits[state][-1]}  ")
            state = node.after[state]
        return path[-1].costs[START], "".join(edits)[:-2] + f"{END.edits[state]:<2}"


def faults_of(signature: str) -> list[int]:
    """Turns with each fault, and neighbours that don't follow one another."""
    codes = [divmod(ord(sign) - FIRST_SIGN, len(FAULTS)) for sign in signature]
    illegal = sum((a, b) not in ((0, 1), (1, 2), (2, 1)) for (a, _), (b, _) in zip(codes, codes[1:]))
    return [*(sum(fault == i for _, fault in codes) for i in range(1, len(FAULTS))), illegal]


def same(left: DataFrame, right: DataFrame, key: str = "conv_id") -> Column:
    return left[key].eqNullSafe(right[key])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their `place` in the order of all conversations, the sign of role and own faults, and a `digest` of the text.

    Ranges of places rather than conversations are dealt to tasks, so that a
    very long conversation, or one turn repeated very often, spreads over many.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).select(
        "*", F.sha2("text", 256).alias("digest"), F.spark_partition_id().alias("origin"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("none").alias("fault"))
    order = ["conv_id", "turn", "role", "digest", "origin"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("origin").withColumn("place", F.monotonically_increasing_id())


def signed_blocks(rows: DataFrame) -> DataFrame:
    """`conv_id`, first place and signature of each block of neighbouring turns in a conversation."""
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when((F.col("fault") != "blank") & F.col("is_first").isNull(), "duplicate").otherwise(F.col("fault"))
    role = F.position(F.left("role", F.lit(1)), F.lit(ROLES))
    role = F.when((F.col("role") == "") | (role == 0), len(ROLES)).otherwise(role - 1)
    sign = F.char(FIRST_SIGN + role * len(FAULTS) + F.array_position(F.array(*map(F.lit, FAULTS)), fault) - 1)
    return (rows.select("conv_id", "place", "role", "fault").join(first, "place", "left")
            .groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
            .agg(F.min("place").alias("start"), F.array_sort(F.collect_list(F.struct("place", sign.alias("sign")))).alias("signs"))
            .select("conv_id", "start", F.array_join("signs.sign", "").alias("signs")))


def repaired_signatures(signatures: DataFrame) -> DataFrame:
    """Each distinct `signature` with its faults, the least `cost` of its repair and the `edits`."""
    names = ["signature", *FAULTS[1:], "illegal", "cost", "edits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            rows = [(signature, *faults_of(signature), *endings.repair(signature)) for signature in batch.column(0).to_pylist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    ending = F.reverse("signature")
    return (signatures.select("signature").distinct().repartitionByRange(F.left(ending, F.lit(64))).sortWithinPartitions(ending)
            .mapInArrow(run, f"signature string, {', '.join(f'{n} long' for n in names[1:-1])}, edits string"))


def edits_by_block(conversations: DataFrame) -> DataFrame:
    """The part of a conversation's `edits` that belongs to each of its `blocks`, with the block's first place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, parts = [], []
            for blocks, edits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                at = 0
                for block in blocks:
                    starts.append(block["start"])
                    parts.append(edits[at:at + EDIT_WIDTH * len(block["signs"])])
                    at += len(parts[-1])
            yield pa.RecordBatch.from_pydict({"start": pa.array(starts, pa.int64()), "edits": pa.array(parts, pa.string())})

    return conversations.select("blocks", "edits").mapInArrow(run, "start long, edits string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit and repaired turns of each conversation in `turns` (`conv_id`, `turn`, `role`, `text`).

    A conversation must consist of an optional system turn and then pairs of user
    and assistant, or of nothing. Turns may be kept, deleted, given another role,
    or inserted without text; blank turns and repeats of an earlier role and text
    must go. The cheapest edits are chosen.

    The audit has `conv_id`, `gaps` in the numbers of turns, turns by first fault
    (`blank`, `duplicate`, `truncated`), `illegal` neighbours, the `cost` and the
    initials of the edits. The repaired turns have `conv_id`, `place` and `step`
    (their order), `role` and `text`. Null role and text count as a space; turns
    without number come first, and turns with the same number go by role and
    text. Null `conv_id` is a conversation of its own. Other columns are ignored.
    """
    rows = stored(ordered_turns(turns), "turns")
    parts = signed_blocks(rows).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "signs"))).alias("blocks"))
    signed = stored(parts.withColumn("signature", F.array_join("blocks.signs", "")), "signatures")
    signed = stored(signed.join(stored(repaired_signatures(signed), "repairs"), "signature").drop("signature"), "audits")
    numbers = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    audit = signed.join(numbers, same(signed, numbers)).select(
        signed["conv_id"], "gaps", *FAULTS[1:], "illegal", "cost", F.translate("edits", "UAua ", "RRII").alias("audit"))

    at = F.posexplode(F.regexp_extract_all("edits", F.lit(f".{{{EDIT_WIDTH}}}"), F.lit(0))).alias("nth", "edit")
    edits = edits_by_block(signed).select("start", at).select((F.col("start") + F.col("nth")).alias("place"), F.trim("edit").alias("edit"))

    def line(i: Column) -> Column:
        edit = F.substring("edit", i, F.lit(1))
        return F.struct(i.alias("step"), edit.alias("edit"), F.when(edit == "K", F.col("role")).when(edit.isin("u", "U"), "user").otherwise("assistant").alias("role"),
                        F.when(edit.isin("u", "a"), "").otherwise(F.col("text")).alias("text"))

    lines = F.explode(F.transform(F.sequence(F.lit(1), F.length("edit")), line)).alias("line")
    repaired = (rows.select("conv_id", "place", "role", "text").join(edits.filter("edit <> 'D'"), "place").select("conv_id", "place", lines)
                .filter("line.edit <> 'D'").select("conv_id", "place", "line.step", "line.role", "line.text"))
    return audit, repaired


def transcript_digests(turns: DataFrame) -> DataFrame:
    """`conv_id` and `sha256` of each conversation's lines `role:text`, in the order of `place` and `step`.

    The digest of a conversation needs its lines one after another, so one task
    reads them, but it holds only some at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            ids, sums = [], []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != key:
                    if digest is not None:
                        ids.append(key)
                        sums.append(digest.hexdigest())
                    key, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums, pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    name = turns.schema["conv_id"].dataType.simpleString()
    kind = to_arrow_type(turns.schema["conv_id"].dataType)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "role", "text")
            .mapInArrow(run, f"conv_id {name}, sha256 string"))
