"""Find the faults of chat conversations and repair them with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, beginning with a user and ending with an assistant. Each turn
is kept, given the role that is due, or deleted; empty turns are inserted where
one is missing.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cartwheel.llm.lines import BLANKS

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where a repaired conversation can stand: nothing said yet, or the last turn's role.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The role letters that may come next, with the state that each leads to.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The role that an inserted or changed turn gets.
DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: A turn that can only be deleted. Any other symbol is the role's letter, in upper case if the text breaks off.
USELESS = "x"
#: What one turn becomes: roles of turns inserted before it, then kept, deleted or changed to user or assistant.
STEP = re.compile("[ua]*[KDUA]")

Costs = tuple[float, ...]


def _then(first: tuple[Costs, ...], second: tuple[Costs, ...]) -> tuple[Costs, ...]:
    """Min-plus product: the least costs of one transition followed by another."""
    return tuple(tuple(min(row[m] + second[m][t] for m in STATES) for t in STATES) for row in first)


def _inserts() -> tuple[Costs, ...]:
    """Least costs of moving between states by inserted turns alone; two reach every state that any number does."""
    stay = tuple(tuple(0 if s == t else float("inf") for t in STATES) for s in STATES)
    one = tuple(tuple(min(stay[s][t], INSERT if NEXT[s][DUE[s]] == t else float("inf")) for t in STATES) for s in STATES)
    return _then(one, one)


INSERTS = _inserts()
#: Least costs of ending: an assistant has spoken last, or nothing is left.
ENDING = tuple(min(INSERTS[s][START], INSERTS[s][ASSISTANT]) for s in STATES)


def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state: letter, cost and next state, in the audit's order of preference."""
    found = [("D", DELETE, state)]
    if symbol != USELESS:
        cost = TRUNCATED if symbol.isupper() else 0
        if symbol.lower() in NEXT[state]:
            found.append(("K", cost, NEXT[state][symbol.lower()]))
        found.append((DUE[state].upper(), cost + REROLE, NEXT[state][DUE[state]]))
    return found


@lru_cache(maxsize=None)
def transition(symbol: str, power: int) -> tuple[Costs, ...]:
    """Least costs between states over ``2 ** power`` equal turns, inserts before each of them included."""
    if power:
        half = transition(symbol, power - 1)
        return _then(half, half)
    step = [[min([c for _, c, to in choices(symbol, s) if to == t], default=float("inf")) for t in STATES] for s in STATES]
    return _then(INSERTS, tuple(map(tuple, step)))


def ahead(symbol: str, count: int, costs: Costs) -> Costs:
    """Least costs from before ``count`` equal turns to the end, given those from after them."""
    for power in range(count.bit_length()):
        if count >> power & 1:
            costs = tuple(min(a + b for a, b in zip(row, costs)) for row in transition(symbol, power))
    return costs


@lru_cache(maxsize=1 << 14)
def unrolled(symbol: str, count: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest steps over ``count`` equal turns, the first in letter order among equals, and the state they end in.

    A run is halved down to single turns. Halves that begin alike are unrolled once.
    """
    if count > 1:
        half = 1 << (count - 1).bit_length() - 1
        first, state = unrolled(symbol, count - half, state, _relative(ahead(symbol, half, after)))
        second, state = unrolled(symbol, half, state, after)
        return first + second, state
    before, steps = ahead(symbol, 1, after), ""
    while True:
        options = [(letter, cost + after[to], to) for letter, cost, to in choices(symbol, state)]
        due = NEXT[state][DUE[state]]
        options.insert(1, (DUE[state], INSERT + before[due], due))
        letter, _, state = next(x for x in options if x[1] == before[state])
        steps += letter
        if letter.isupper():
            return steps, state


def _relative(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 12)
def repair(runs: tuple[tuple[str, int], ...]) -> tuple[int, list[str]]:
    """Cost and steps of the cheapest repair of a conversation, given as runs of equal symbols.

    Returns one step for each turn; turns inserted at the end belong to the last one.
    """
    costs = [ENDING]
    for symbol, count in reversed(runs):
        costs.append(ahead(symbol, count, costs[-1]))
    steps, state = [], START
    for (symbol, count), after in zip(runs, costs[-2::-1]):
        found, state = unrolled(symbol, count, state, _relative(after))
        steps += STEP.findall(found)
    while ENDING[state]:
        steps[-1] += DUE[state]
        state = NEXT[state][DUE[state]]
    return int(costs[-1][START]), steps


@arrow_udf(StructType().add("cost", LongType()).add("steps", ArrayType(StringType())))
def _repairs(runs: pa.Array) -> pa.Array:
    """``repair`` for a column of runs, each with the place of its first turn; the last entry only ends them."""
    found = []
    for row in runs.to_pylist():
        starts = [x["place"] for x in row]
        cost, steps = repair(tuple((x["symbol"], b - a) for x, a, b in zip(row, starts, starts[1:])))
        found.append({"cost": cost, "steps": steps})
    return pa.array(found, pa.struct([("cost", pa.int64()), ("steps", pa.list_(pa.string()))]))


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation with their place, from 1, and their first fault.

    Turns are ordered by ``turn``, nulls first, and among equals by role and
    text. A fault is ``blank`` (no text), ``duplicate`` (role and text were
    there before), ``truncated`` (the text doesn't end in a full stop, question
    mark or exclamation mark) or null. A null role or text is an empty one.
    Turns without a conversation id belong to none and are left out.
    """
    turns = turns.where("conv_id is not null")
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    fault = (
        F.when(F.btrim("text", F.lit(BLANKS)) == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1).isin(".", "?", "!"), "truncated")
    )
    return turns.withColumn("place", F.row_number().over(order)).withColumn("fault", fault)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. Faults are those of ``marked_turns``. Keeping a turn is free,
    a change of role costs 3, a deletion 4, an insertion 3, and a truncated turn
    that stays 3. Blank and duplicate turns must go.

    Returns for each conversation: ``gaps`` (turn numbers missing between the
    first and the last), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` (neighbours other than system and user,
    user and assistant, assistant and user), ``cost``, ``audit`` (K, R, D and I
    for each turn kept, changed, deleted or inserted; the first in letter order
    among equally cheap ones) and ``steps``, which ``repaired_turns`` applies.
    An empty table gives an empty result.

    Only runs of equal symbols are gathered, never texts, so a conversation's
    row holds no more than one letter for each of its turns.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    letter = F.substring("role", 1, 1)
    known = F.when(letter.isin("s", "u", "a"), letter).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), USELESS).when(F.col("fault").isNull(), known).otherwise(F.upper(known))
    marked = marked_turns(turns).select("conv_id", "turn", "place", "fault", letter.alias("letter"), symbol.alias("symbol"))
    pairs = marked.select(
        "*",
        F.concat(F.lag("letter").over(order), "letter").alias("pair"),
        (~F.lag("turn").over(order).eqNullSafe(F.col("turn"))).alias("new_turn"),
        (~F.lag("symbol").over(order).eqNullSafe(F.col("symbol"))).alias("new_run"),
    )
    starts = F.collect_list(F.when(F.col("new_run"), F.struct("place", "symbol")))
    end = F.struct((F.max("place") + 1).alias("place"), F.lit("").alias("symbol"))
    found = pairs.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_turn") & F.col("turn").isNotNull()), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.array_append(starts, end)).alias("runs"),
    )
    found = found.withColumn("repair", _repairs("runs"))
    audit = F.translate(F.array_join("repair.steps", ""), "uaUA", "IIRR")
    return found.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", audit.alias("audit"), "repair.steps"
    )


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after its cheapest repair, as found by ``audit_conversations``.

    Returns ``conv_id``, ``place`` (from 1, in the repaired conversation's
    order, with gaps where turns went), ``part`` (orders what stands at one
    place), ``turn`` (null for inserted turns), ``role`` and ``text``.
    """
    edits = F.posexplode(F.split(F.element_at("steps", F.col("place")), "")).alias("part", "edit")
    found = marked_turns(turns).join(audits.select("conv_id", "steps"), "conv_id").select("conv_id", "place", "turn", "role", "text", edits)
    edit, inserted = F.col("edit"), F.col("edit").isin("u", "a")
    return found.where(edit.isin("K", "U", "A", "u", "a")).select(
        "conv_id",
        "place",
        "part",
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
