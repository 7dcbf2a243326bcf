"""Mends the structure of conversations by the cheapest edits.

A sound conversation is empty, or has one or more pairs of a user's and an
assistant's turn, with at most one system turn before them.  Finding the
cheapest edits is a Viterbi search over the states between turns, and a
conversation may be too long for one task.  So the turns are cut into chunks
that are all searched at once, each from a guessed vector of costs at its end.
Chunks whose neighbour turns out to end with other costs are searched again,
until the vectors differ only by constants, which no choice depends on.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .common import WORD_PATTERN, quoted, text_identity, written

# Turns searched together are at most 2 to this power.
CHUNK_BITS = 12
# What each edit costs, and a truncated turn that stays.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1
# States between turns: at the start, after the system's turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
# From each state: where a turn by the speaker who is due leads, and what it costs to end there.
DUE = (USER, USER, ASSISTANT, USER)
ENDING = (0, 2 * COSTS["I"], COSTS["I"], 0)
# A turn is coded by its role (user, assistant, system or other) and fault (none, blank, duplicate or truncated).
ROLES, FAULTS = "uas", ("", "blank", "duplicate", "truncated")
CODES = "abcdefghijklmnop"

VECTOR = T.ArrayType(T.IntegerType())
EDITS = T.ArrayType(T.StructType([T.StructField("turn", T.IntegerType()), T.StructField("edit", T.StringType()),
                                  T.StructField("role", T.StringType()), T.StructField("cost", T.IntegerType())]))


@lru_cache(maxsize=1 << 14)
def step(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs before a turn, less the least of them, given those after it.

    Also the edits that lead there from each state, and the state they end in:
    the cheapest, and the first in alphabetical order among equals.
    """
    fault, role = divmod(CODES.index(code), 4)
    stays = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0

    def choices(state: int) -> list[tuple[int, str, int]]:
        found = [(COSTS["D"] + after[state], "D", state)]
        if FAULTS[fault] not in ("blank", "duplicate"):
            found.append((COSTS["R"] + stays + after[DUE[state]], "R", DUE[state]))
            if role < 2 and DUE[state] == (USER, ASSISTANT)[role]:
                found.append((stays + after[DUE[state]], "K", DUE[state]))
            if role == 2 and state == START:
                found.append((stays + after[SYSTEM], "K", SYSTEM))
        return found

    best = []
    for state in range(4):
        options, inserted = choices(state), state
        for n in (1, 2):
            inserted = DUE[inserted]
            options += [(COSTS["I"] * n + cost, "I" * n + edit, end) for cost, edit, end in choices(inserted)]
        best.append(min(options))
    least = min(cost for cost, _, _ in best)
    return tuple(cost - least for cost, _, _ in best), tuple((edits, end) for _, edits, end in best)


def costs_before(codes: str, after: tuple[int, ...]) -> tuple[int, ...]:
    for code in reversed(codes):
        after, _ = step(code, after)
    return after


def edits_of(codes: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits of a chunk from ``state`` on, and the state after it."""
    moves = []
    for code in reversed(codes):
        after, move = step(code, after)
        moves.append(move)
    edits = []
    for move in reversed(moves):
        made, state = move[state]
        edits.append(made)
    return "".join(edits), state


@F.pandas_udf(VECTOR)
def _costs(codes: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([list(costs_before(c, tuple(map(int, a)))) for c, a in zip(codes, after)], dtype=object)


@F.pandas_udf(VECTOR)
def _exit(codes: pd.Series, after: pd.Series, entry: pd.Series) -> pd.Series:
    return pd.Series([[edits_of(c, tuple(map(int, a)), int(e[0]))[1]] for c, a, e in zip(codes, after, entry)], dtype=object)


@F.pandas_udf(EDITS)
def _edits(codes: pd.Series, after: pd.Series, entry: pd.Series, last: pd.Series) -> pd.Series:
    """Every edit of a chunk with the number of the turn that it changes or comes before."""
    out = []
    for c, a, e, ends in zip(codes, after, entry, last):
        state, turn, rows = int(e[0]), 0, []
        edits, end = edits_of(c, tuple(map(int, a)), state)
        for edit in edits + ("I" * (ENDING[end] // COSTS["I"]) if ends else ""):
            role, cost = None, COSTS[edit]
            if edit == "K" and CODES.index(c[turn]) % 4 == 2:
                state = SYSTEM
            elif edit != "D":
                state = DUE[state]
                role = None if edit == "K" else ("user", "assistant")[state - USER]
            if edit in "KR" and FAULTS[CODES.index(c[turn]) // 4] == "truncated":
                cost += TRUNCATED_COST
            rows.append({"turn": turn, "edit": edit, "role": role, "cost": cost})
            turn += edit != "I"
        out.append(rows)
    return pd.Series(out, dtype=object)


def _settled(chunks: DataFrame, run, edge: tuple[int, ...], side: int, given: str) -> DataFrame:
    """Adds ``given``, the vector that each chunk starts from, once it agrees with what the chunk on that side makes.

    All chunks first start from ``edge``, which is right for those without a
    neighbour.  Each pass runs the chunks again whose neighbour made something
    else; it soon makes the same whatever it started from.
    """
    now = written(chunks.withColumn(given, F.array(*map(F.lit, edge))).withColumn("made", run(given)), "turns-pass")
    while True:
        beside = now.select(F.col("conv").alias("c"), (F.col("chunk") - side).alias("n"), F.col("made").alias("due"))
        matched = now.join(beside, F.col("conv").eqNullSafe(F.col("c")) & (F.col("chunk") == F.col("n")), "left")
        due = matched.withColumn("due", F.coalesce("due", given)).drop("c", "n")
        if not due.where(F.col("due") != F.col(given)).limit(1).count():
            return now.drop("made")
        now = written(due.drop(given, "made").withColumnRenamed("due", given).withColumn("made", run(given)), "turns-pass")


def _code(role: Column, blank: Column, repeated: Column, cut: Column) -> Column:
    speaker = F.when(role == "u", 0).when(role == "a", 1).when(role == "s", 2).otherwise(3)
    fault = F.when(blank, 1).when(repeated, 2).when(cut, 3).otherwise(0)
    return F.substring(F.lit(CODES), fault * 4 + speaker + 1, F.lit(1))


class RepairedConversations:
    """The edits of all conversations, as turns (:meth:`turns`) and as one row each (:meth:`report`)."""

    def __init__(self, ordered: DataFrame, edits: DataFrame, chunks: DataFrame):
        self._ordered, self._edits, self._chunks = ordered, edits, chunks

    def turns(self) -> DataFrame:
        """One row for each edit.

        ``edit`` is K (kept), R (given another role), D (deleted) or I
        (inserted, with an empty text and no turn number).  Sorted by
        ``place``, the rows that aren't deleted are the mended conversation.

        Columns: conv_id, place, edit, turn, role and text.
        """
        old = self._ordered.select(F.col("at").alias("old_at"), "turn", F.col("role").alias("old_role"), "text")
        joined = self._edits.join(old, (F.col("at") == F.col("old_at")) & (F.col("edit") != "I"), "left")
        text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
        return joined.select(F.col("conv").alias("conv_id"), "place", "edit", "turn",
                             F.coalesce("role", "old_role").alias("role"), text.alias("text"))

    def report(self) -> DataFrame:
        """Faults found and edits made, one row for each conversation.

        ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
        ``truncated`` the turns by their first fault, ``illegal`` the
        neighbouring turns whose roles don't follow each other in a sound
        conversation.  ``cost`` and ``audit`` are those of the edits, in order.

        Columns: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.
        """
        numbers = self._ordered.groupBy("conv").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
        c = self._chunks
        following = c.select(F.col("conv").alias("c"), (F.col("chunk") - 1).alias("n"), F.substring("codes", 1, 1).alias("next"))
        c = c.join(following, F.col("conv").eqNullSafe(F.col("c")) & (F.col("chunk") == F.col("n")), "left").drop("c", "n")
        letters = F.translate(F.concat("codes", F.coalesce("next", F.lit(""))), CODES, "uas-" * 4)
        count = lambda text, kept: F.length(F.regexp_replace(text, f"[^{kept}]", ""))
        # A place between two turns is sound if the later one may follow the earlier: look behind and ahead of it.
        sound = F.regexp_count(letters, F.lit("(?<=[sa])(?=u)|(?<=u)(?=a)"))
        found = c.groupBy("conv").agg(
            *[F.sum(count(F.col("codes"), CODES[4 * i:4 * i + 4])).alias(name) for i, name in enumerate(FAULTS) if i],
            F.sum(F.length(letters) - 1 - sound).alias("illegal"))
        edits = self._edits.groupBy("conv", "chunk").agg(
            F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("place", "edit"))).alias("edits"))
        edits = edits.select("conv", "chunk", "cost", F.array_join("edits.edit", "").alias("audit"))
        made = edits.groupBy("conv").agg(F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("chunk", "audit"))).alias("parts"))
        same = lambda x: F.col("conv").eqNullSafe(F.col(x))
        joined = (numbers.join(found.withColumnRenamed("conv", "f"), same("f")).join(made.withColumnRenamed("conv", "m"), same("m")))
        return joined.select(F.col("conv").alias("conv_id"), "gaps", *[F.col(x).cast("long").alias(x) for x in (*FAULTS[1:], "illegal", "cost")],
                             F.array_join("parts.audit", "").alias("audit"))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> RepairedConversations:
    """Find the cheapest edits that make every conversation sound.

    Turns are taken in order of their numbers, nulls first, equal numbers by
    role and text.  Roles count by their first letter: u, a or s.  A turn is
    blank without a character other than ASCII white space, a duplicate if
    the conversation has had its role and text before, and truncated if its
    last such character isn't a full stop, question or exclamation mark.
    Blank and duplicate turns have to go.  A null role or text counts as
    empty.  Rows with a null conversation id form one conversation, repeated
    rows are duplicates, and an empty table has no conversations.
    """
    text, role = (F.coalesce(quoted(c), F.lit("")) for c in (text_col, role_col))
    rows = turns.select(quoted(conv_col).alias("conv"), quoted(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    # The row number only deals equal rows out to several tasks.
    order = ["conv", "turn", "role", F.substring("text", 1, 64), text_identity(F.col("text")), "row"]
    ordered = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                      .withColumn("at", F.monotonically_increasing_id()), "turns-ordered")

    # Row numbers go up by one within a partition and leave 33 bits for that; chunks are numbered without gaps.
    part, within = F.shiftright("at", 33), F.shiftright(F.col("at").bitwiseAND(F.lit((1 << 33) - 1)), CHUNK_BITS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("part")).agg(F.max(within + 1).alias("chunks")).select(
        F.col("part").alias("p"), F.coalesce(F.sum("chunks").over(earlier), F.lit(0)).alias("ahead"))

    ends = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    facts = ordered.select("conv", "at", F.substring("role", 1, 1).alias("role"), (~F.col("text").rlike(WORD_PATTERN)).alias("blank"),
                           (~ends.isin(".", "!", "?")).alias("cut"), F.xxhash64("role", "text").alias("said"), F.hash("text", "role").alias("too"))
    facts = written(facts, "turns-facts")
    first = facts.groupBy("conv", "said", "too").agg(F.min("at").alias("first")).select("first")
    coded = (facts.join(first, F.col("at") == F.col("first"), "left").join(F.broadcast(parts), part == F.col("p"))
             .select("conv", "at", (F.col("ahead") + within).alias("chunk"),
                     _code(F.col("role"), F.col("blank"), F.col("first").isNull(), F.col("cut")).alias("code")))
    chunks = coded.groupBy("conv", "chunk").agg(F.sort_array(F.collect_list(F.struct("at", "code"))).alias("turns"))
    chunks = written(chunks.select("conv", "chunk", F.col("turns")[0]["at"].alias("first"), F.array_join("turns.code", "").alias("codes")), "turns-chunks")

    # Only conversations that go on in another chunk need more than one pass.
    spans = chunks.groupBy(F.col("conv").alias("c")).agg(F.min("chunk").alias("from"), F.max("chunk").alias("to"))
    spread = chunks.join(spans.where(F.col("from") < F.col("to")), F.col("conv").eqNullSafe(F.col("c"))).drop("c", "from")
    costs = _settled(spread, lambda given: _costs("codes", given), ENDING, 1, "after")
    states = _settled(costs, lambda given: _exit("codes", "after", given), (START,), -1, "entry")
    known = states.select(F.col("first").alias("f"), "after", "entry", (F.col("chunk") == F.col("to")).alias("last"))
    ready = chunks.join(known, F.col("first") == F.col("f"), "left").select(
        "conv", "chunk", "first", "codes", F.coalesce("after", F.array(*map(F.lit, ENDING))).alias("after"),
        F.coalesce("entry", F.array(F.lit(START))).alias("entry"), F.coalesce("last", F.lit(True)).alias("last"))
    made = ready.select("conv", "chunk", "first", F.posexplode(_edits("codes", "after", "entry", "last")).alias("place", "e"))
    edits = written(made.select("conv", "chunk", F.struct("chunk", "place").alias("place"), (F.col("first") + F.col("e.turn")).alias("at"),
                                "e.edit", "e.role", "e.cost"), "turns-edits")
    return RepairedConversations(ordered, edits, chunks)
