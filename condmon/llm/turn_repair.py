"""Repairs the order of roles in conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. A generalised LR parser reads the turns with a
graph of stacks: besides keeping a turn it may delete it, give it another role or
insert a turn before it. Stacks with equal tops merge, and the one with the least
``(cost, edits)`` stays.

Long conversations are cut into blocks. Each block is parsed from every stack that
an earlier block may leave, so blocks are parsed at once and joined by their
tops afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.llm.shipping import ship_package
from condmon.llm.stored import stored


class Costs(NamedTuple):
    """Costs of edits, and of a truncated turn that stays."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


#: States after: nothing, "s", "s u", "u", pairs, pairs and "u".
SHIFT = {(0, "s"): 1, (1, "u"): 2, (2, "a"): 6, (0, "u"): 3, (3, "a"): 7, (4, "u"): 5, (5, "a"): 8}
#: A finished "s u a", "u a" or "pairs u a" becomes "pairs" (state 4).
REDUCED_LENGTH = {6: 3, 7: 2, 8: 3}
PAIRS = 4
ACCEPTED = (0, PAIRS)
#: The stack below each top, which is the only one of this grammar.
STACKS = {0: (0,), 1: (0, 1), 2: (0, 1, 2), 3: (0, 3), 4: (0, 4), 5: (0, 4, 5)}

#: One letter for each turn: its role's initial, or "o" for any other role; in
#: upper case if its text is truncated, and as a digit if it must be deleted.
INITIALS = "suao"
DOOMED = "0123"
_PLAIN = str.maketrans(INITIALS.upper() + DOOMED, INITIALS * 2)
#: Edits of a turn. Their order is that of the edits' names, as J and S only tell
#: which role an inserted or rerolled turn has.
USER_INSERTED, ASSISTANT_INSERTED, TO_USER, TO_ASSISTANT = "I", "J", "R", "S"
#: Turns parsed together; a power of two.
BLOCK_TURNS = 4096


def _shifted(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after a turn of ``role``, or None if none may follow."""
    state = SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack = (*stack, state)
    return (*stack[: -REDUCED_LENGTH[state]], PAIRS) if state in REDUCED_LENGTH else stack


class _Tops(dict):
    """The best ``(cost, edits, stack)`` of each stack top."""

    def offer(self, cost: int, edits: str, stack: tuple[int, ...] | None) -> bool:
        if stack is None or (stack[-1] in self and self[stack[-1]] <= (cost, edits, stack)):
            return False
        self[stack[-1]] = (cost, edits, stack)
        return True


def _with_inserts(tops: _Tops, price: int) -> _Tops:
    waiting = list(tops.values())
    while waiting:
        cost, edits, stack = waiting.pop()
        for role, edit in (("u", USER_INSERTED), ("a", ASSISTANT_INSERTED)):
            longer = _shifted(stack, role)
            if tops.offer(cost + price, edits + edit, longer):
                waiting.append(tops[longer[-1]])
    return tops


@lru_cache(maxsize=20_000)
def parse(turns: str, top: int = 0, costs: Costs = Costs()) -> tuple[tuple[int, int, str], ...]:
    """Read a block of turns from the stack with ``top``: ``(top, cost, edits)`` of
    the cheapest edits to each stack top that can follow."""
    tops = _with_inserts(_Tops({top: (0, "", STACKS[top])}), costs.insert)
    for turn in turns:
        after = _Tops()
        for cost, edits, stack in tops.values():
            after.offer(cost + costs.delete, edits + "D", stack)
            if turn in DOOMED:
                continue
            fault = costs.truncated if turn.isupper() else 0
            after.offer(cost + costs.keep + fault, edits + "K", _shifted(stack, turn.lower()))
            after.offer(cost + costs.rerole + fault, edits + TO_USER, _shifted(stack, "u"))
            after.offer(cost + costs.rerole + fault, edits + TO_ASSISTANT, _shifted(stack, "a"))
        tops = _with_inserts(after, costs.insert)
    return tuple((t, cost, edits) for t, (cost, edits, _) in sorted(tops.items()))


def join_blocks(blocks: list[str], costs: Costs = Costs()) -> tuple[int, list[str]]:
    """Cost and edits, block by block, of the cheapest repair of a conversation."""
    tops: dict[int, tuple[int, list[str]]] = {0: (0, [])}
    for turns in blocks:
        after: dict[int, tuple[int, list[str]]] = {}
        for top, (cost, edits) in tops.items():
            for end, more, added in parse(turns, top, costs):
                if end not in after or (cost + more, [*edits, added]) < after[end]:
                    after[end] = (cost + more, [*edits, added])
        tops = after
    return min(tops[top] for top in ACCEPTED if top in tops)


def _repaired(blocks: Column, costs: Costs) -> Column:
    """Cost, edits of each block and number of illegal neighbours of a conversation."""

    @F.arrow_udf("struct<cost: bigint, edits: array<string>, illegal: bigint>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for turns in batch.to_pylist():
                cost, edits = join_blocks(turns, costs)
                roles = "".join(turns).translate(_PLAIN)
                illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
                rows.append({"cost": cost, "edits": edits, "illegal": illegal})
            kind = pa.struct([("cost", pa.int64()), ("edits", pa.list_(pa.string())), ("illegal", pa.int64())])
            yield pa.array(rows, kind)

    return run(blocks)


def _names(edits: Column) -> Column:
    """Initials of edits, whatever role they give."""
    return F.translate(edits, ASSISTANT_INSERTED + TO_ASSISTANT, USER_INSERTED + TO_USER)


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` the repaired turns."""

    report: DataFrame
    turns: DataFrame


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in order, with the first fault of each.

    ``place`` numbers them; turns of a conversation follow each other by it.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Also a conversation with very many turns is spread over several tasks.
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    content = F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    ordered = stored(
        ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("content", content), "ordered-turns"
    )
    repeated = (
        ordered.groupBy("conv_id", "content")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
        .drop("times")
    )
    end = F.right(F.btrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    return ordered.join(repeated, ["conv_id", "content"], "left").select(
        "conv_id",
        "turn",
        "place",
        F.substr("role", F.lit(1), F.lit(1)).alias("initial"),
        fault.alias("fault"),
        "role",
        "text",
    )


def repair_turns(turns: DataFrame, costs: Costs = Costs()) -> Repair:
    """Repair all conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are read by ``turn``, NULL first, then by role and text. A turn's first
    fault counts: ``blank``, ``duplicate`` (role and text were there before) or
    ``truncated`` (the text ends without ``.``, ``!`` or ``?``). Blank and duplicate
    turns are deleted. Other turns are kept, deleted or given another role, and
    empty turns inserted, at the least total of ``costs``. (Inserting pays only if
    it costs less than deleting.)

    ``report``: ``conv_id``, ``gaps`` (missing turn numbers), the number of turns
    with each fault, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit``, the initials of the edits in order; of equally
    cheap repairs the one whose audit comes first. ``turns``: ``conv_id``, ``place``
    (ascending within a conversation), ``role``, ``text`` and ``edit``.

    NULL roles and texts count as empty. Turns without a conversation are left out,
    other columns are ignored, and an empty table gives two empty ones.
    """
    ship_package(turns.sparkSession)
    marked = stored(_marked(turns), "marked-turns")
    plain = F.when(F.col("initial").isin(*INITIALS[:3]), F.col("initial")).otherwise("o")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), F.translate(plain, INITIALS, DOOMED))
        .when(F.col("fault") == "truncated", F.upper(plain))
        .otherwise(plain)
    )
    blocks = (
        marked.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))).alias("turns"))
        .select(
            "conv_id",
            F.struct(
                "block", F.col("turns.place").alias("places"), F.array_join("turns.letter", "").alias("letters")
            ).alias("b"),
        )
    )
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list("b")).alias("blocks"))
    repaired = stored(whole.withColumn("repair", _repaired(F.col("blocks.letters"), costs)), "repairs")

    numbers = marked.select("conv_id", "turn").distinct().groupBy("conv_id")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    report = (
        numbers.agg(gaps.alias("gaps"))
        .join(marked.groupBy("conv_id").agg(*faults), "conv_id")
        .join(repaired.select("conv_id", "repair"), "conv_id")
        .select(
            "conv_id",
            "gaps",
            "blank",
            "duplicate",
            "truncated",
            "repair.illegal",
            "repair.cost",
            _names(F.array_join("repair.edits", "")).alias("audit"),
        )
    )
    return Repair(report, _repaired_turns(marked, repaired))


def _repaired_turns(marked: DataFrame, repaired: DataFrame) -> DataFrame:
    """Apply the edits to the turns."""
    pairs = F.explode(F.arrays_zip(F.col("blocks.places").alias("places"), F.col("repair.edits").alias("edits")))
    # The edits of a turn, after those of turns inserted before it.
    steps = F.regexp_extract_all("b.edits", F.lit("[IJ]*[DKRS]|[IJ]+$"), F.lit(0))
    each = (
        repaired.select("conv_id", pairs.alias("b"))
        .select(
            "conv_id",
            F.element_at("b.places", -1).alias("last"),
            F.explode(F.arrays_zip(F.col("b.places").alias("place"), steps.alias("edits"))).alias("s"),
        )
        .select("conv_id", "last", "s.*")
        .select(
            "conv_id",
            F.coalesce("place", "last").alias("at"),
            F.col("place").isNull().alias("after"),
            "place",
            F.posexplode(F.split("edits", "")).alias("step", "edit"),
        )
        .where("edit NOT IN ('', 'D')")
    )
    role = (
        F.when(F.col("edit").isin(USER_INSERTED, TO_USER), "user")
        .when(F.col("edit").isin(ASSISTANT_INSERTED, TO_ASSISTANT), "assistant")
        .otherwise(F.col("role"))
    )
    inserted = F.col("edit").isin(USER_INSERTED, ASSISTANT_INSERTED)
    return each.join(marked.select("place", "role", "text"), "place", "left").select(
        "conv_id",
        F.struct("at", "after", "step").alias("place"),
        role.alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        _names(F.col("edit")).alias("edit"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` lines in order.

    Turns are read one after another, so a long conversation needs no more memory.
    """
    ship_package(turns.sparkSession)
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple] = []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if conv == current:
                    digest.update(b"\n")
                else:
                    if current is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                digest.update(line.encode())
            yield _digest_rows(done, batch.schema.field("conv_id").type)
        if current is not None:
            yield _digest_rows([(current, digest.hexdigest())], batch.schema.field("conv_id").type)

    grouped = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    return grouped.mapInArrow(run, f"conv_id {kind}, sha256 string")


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"]
    )
