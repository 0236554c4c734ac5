"""Repairing the structure of conversations with the fewest edits.

A conversation may open with a system turn; then user and assistant take turns,
and the assistant has the last word. Turns that are blank or repeat an earlier
one must go, those that break off should. Each turn is kept, given another role
or deleted, and turns can be inserted; the cheapest edits are found by dynamic
programming from the end.

Costs from the end are held only at checkpoints, about as many as there are
turns between two of them. So a conversation of any length is shared by many
tasks: each block of turns first tells what it costs to cross, then, with the
costs at its end known, is worked out again and walked forward.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.common import running_totals, store, text_key

#: Turns between checkpoints, at least; long conversations have the square root of their length.
LEAST_BLOCK = 256
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: What the last turn so far was: none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that must follow, unless a system turn opens the conversation.
NEXT = (USER, USER, ASSISTANT, USER)
KEEP = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Costs at the end of a conversation: what is missing is inserted.
END = [0, 2 * INSERT, INSERT, 0]
FAR = 1 << 60
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}
LEGAL = ("su", "ua", "au")


def _edits(state: int, role: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """Edits that deal with a turn, in the order of their letters: letter, cost, state after it."""
    yield "D", DELETE, state
    if fault not in ("b", "d"):
        price = BROKEN_OFF if fault == "t" else 0
        if (state, role) in KEEP:
            yield "K", price, KEEP[state, role]
        yield "R", REROLE + price, NEXT[state]


def _before(ahead: list[int], role: str, fault: str) -> list[int]:
    """Cost from each state before a turn, given those after it."""
    costs = [min(cost + ahead[after] for _, cost, after in _edits(state, role, fault)) for state in range(4)]
    for _ in range(2):  # at most two turns are inserted in a row
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


def crossing(roles: str, faults: str) -> list[int]:
    """What it costs to cross a block from each state to each state, as one list of 16."""
    ends = [[0 if state == end else FAR for state in range(4)] for end in range(4)]
    for turn in zip(reversed(roles), reversed(faults)):
        ends = [_before(ahead, *turn) for ahead in ends]
    return [min(ends[end][state], FAR) for state in range(4) for end in range(4)]


def walk(roles: str, faults: str, ahead: list[int], state: int) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of a block, and the state after it."""
    costs = [ahead]
    for turn in zip(reversed(roles), reversed(faults)):
        costs.append(_before(costs[-1], *turn))
    letters = []
    for role, fault in zip(roles, faults):
        here, after = costs.pop(), costs[-1]
        while True:
            # D comes before I, and I before K and R.
            tight = [e for e in _edits(state, role, fault) if e[1] + after[e[2]] == here[state]]
            if tight and tight[0][0] == "D" or INSERT + here[NEXT[state]] != here[state]:
                break
            letters.append("I")
            state = NEXT[state]
        letters.append(tight[0][0])
        state = tight[0][2]
    return "".join(letters), state


@F.pandas_udf(T.ArrayType(T.LongType()))
def _crossing(roles: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series(list(map(crossing, roles, faults)), dtype=object)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _checkpoints(blocks: pd.Series) -> pd.Series:
    """Costs from each state at the end of every block, and last those at the start of the conversation."""
    found = []
    for crossings in blocks:
        costs = [END]
        for block in reversed(list(crossings)):
            costs.append([min(block[4 * state + end] + costs[-1][end] for end in range(4)) for state in range(4)])
        found.append([*reversed(costs[:-1]), costs[-1]])
    return pd.Series(found, dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _walks(roles: pd.Series, faults: pd.Series, ahead: pd.Series) -> pd.Series:
    """For each state in which a block may be entered: the state after it, then its edits."""
    found = []
    for turns in zip(roles, faults, ahead):
        walks = [walk(*turns, state) for state in range(4)]
        found.append([f"{state}{letters}" for letters, state in walks])
    return pd.Series(found, dtype=object)


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn with what the repair needs to know of it, but for its text: a digest stands for role and text."""
    text = F.coalesce("text", F.lit(""))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    last = F.right(F.rtrim(F.translate(text, "\t\n\x0b\x0c\r", "     ")), F.lit(1))
    return turns.select(
        "conversation", "turn", digest_of("role", "text").alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"),
        F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t").alias("fault"), F.lit(1).cast("long").alias("one"))


def digest_of(role: str, text: str) -> Column:
    return F.unhex(F.sha2(F.concat(F.coalesce(role, F.lit("")), F.lit("\x00"), F.coalesce(text, F.lit(""))), 256))


def find_edits(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The cheapest repair of each conversation in ``turns`` (its id, turn, role, text).

    Returns conversation (the id as text; see text_key), gaps (turn numbers that
    are missing between the first and the last), blank, duplicate and truncated
    (turns by their first fault), illegal (neighbours whose roles may not follow
    each other), cost and edits: a letter for each step, D for a deleted, I for an
    inserted, K for a kept turn and R for one with another role. Of equally
    cheap repairs the first in ASCII order is taken.

    Turns are taken by number, missing numbers first; those that share one, by a
    digest of role and text. A missing role or text counts as empty.
    """
    marked = store(_marked(turns.withColumn("conversation", text_key(turns[id_col]))), "turns")
    placed = store(running_totals(marked, "conversation", ["turn", "digest"], "one"), "placed-turns")
    first = placed.filter("fault != 'b'").groupBy(
        F.col("conversation").alias("of"), F.col("digest").alias("said")).agg(F.min("before").alias("first"), F.count("*").alias("times")).filter("times > 1")
    again = placed.join(first, (placed["conversation"] == first["of"]) & (placed["digest"] == first["said"]), "left")
    fault = F.when((F.col("fault") != "b") & (F.col("before") > F.col("first")), "d").otherwise(F.col("fault"))

    size = F.greatest(F.lit(LEAST_BLOCK), F.ceil(F.sqrt("total")))
    letters = F.array_sort(F.collect_list(F.struct("before", "role", fault.alias("fault"))))
    blocks = again.groupBy("conversation", F.floor(F.col("before") / size).alias("block")).agg(letters.alias("turns"))
    blocks = blocks.select("conversation", "block", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))
    blocks = store(blocks.withColumn("crossing", _crossing("roles", "faults")), "turn-blocks")

    ordered = F.array_sort(F.collect_list(F.struct("block", "crossing")))
    ends = blocks.groupBy("conversation").agg(ordered.alias("b")).withColumn("costs", _checkpoints("b.crossing"))
    ends = ends.select(F.col("conversation").alias("of"), F.explode(F.arrays_zip(F.col("b.block").alias("at"), F.slice("costs", 1, F.size("b")).alias("ahead"))).alias("e"),
                       F.element_at("costs", -1)[NONE].alias("cost")).select("of", "e.*", "cost")
    walked = blocks.join(ends, (blocks["conversation"] == ends["of"]) & (blocks["block"] == ends["at"])).withColumn(
        "walks", _walks("roles", "faults", "ahead"))
    return _joined(walked).join(_gaps(placed), "conversation")


def _count(text: str, letter: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(letter), F.lit("")))


def _joined(walked: DataFrame) -> DataFrame:
    """Blocks put together: each is entered in the state in which the one before it was left."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda k: F.substring("roles", k, F.lit(2)))
    broken = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin(*LEGAL))).cast("long")
    block = F.struct("block", "walks", F.left("roles", F.lit(1)).alias("opens"), F.right("roles", F.lit(1)).alias("closes"))
    whole = walked.groupBy("conversation").agg(
        F.array_sort(F.collect_list(block)).alias("blocks"), F.first("cost").alias("cost"), F.sum(broken).alias("inside"),
        *(F.sum(_count("faults", letter)).cast("long").alias(name) for letter, name in FAULTS.items()))

    start = F.struct(F.lit("0").alias("state"), F.array().cast("array<string>").alias("edits"), F.lit("").alias("role"), F.lit(0).cast("long").alias("illegal"))

    def enter(done: Column, block: Column) -> Column:
        taken = F.element_at(block["walks"], done["state"].cast("int") + 1)
        pair = F.concat(done["role"], block["opens"])
        return F.struct(
            F.left(taken, F.lit(1)).alias("state"), F.array_append(done["edits"], F.substring(taken, F.lit(2), F.length(taken))).alias("edits"),
            block["closes"].alias("role"), (done["illegal"] + ((F.length(pair) == 2) & ~pair.isin(*LEGAL)).cast("long")).alias("illegal"))

    # An assistant's turn that is missing at the end is inserted there.
    missing = F.element_at(F.array(*(F.lit("I" * (cost // INSERT)) for cost in END)), F.col("r.state").cast("int") + 1)
    return whole.withColumn("r", F.aggregate("blocks", start, enter)).select(
        "conversation", *FAULTS.values(), (F.col("inside") + F.col("r.illegal")).alias("illegal"), "cost",
        F.concat(F.array_join("r.edits", ""), missing).alias("edits"))


def _gaps(placed: DataFrame) -> DataFrame:
    numbers = placed.groupBy("conversation").agg(
        F.max("turn").alias("last"), F.min("turn").alias("first"), F.count_distinct("turn").alias("different"))
    return numbers.select("conversation", F.coalesce(F.expr("last - first + 1 - different"), F.lit(0)).cast("long").alias("gaps"))


def _repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    """conversation, role and text of what each repair leaves; a conversation's edits come before its turns."""
    names, state, edits, at, now = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}, NONE, "", 0, None

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while edits[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield now, names[state], ""

    for conversation, letters, role, text in turns:
        if letters is not None:
            yield from inserted()
            now, edits, at, state = conversation, letters, 0, NONE
            continue
        yield from inserted()
        letter, at = edits[at], at + 1
        if letter != "D":
            state = KEEP[state, role[0]] if letter == "K" else NEXT[state]
            yield now, role if letter == "K" else names[state], text
    yield from inserted()


def repaired_turns(turns: DataFrame, edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns that the ``edits`` leave: conversation, role, text.

    Each conversation lies whole and in order in one partition, which is read as
    a stream, never held at once.
    """
    said = turns.select(
        text_key(turns[id_col]).alias("conversation"), F.lit(None).cast("string").alias("edits"), F.col("turn").cast("long").alias("turn"),
        digest_of("role", "text").alias("digest"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    none = F.lit(None)
    heads = edits.select("conversation", "edits", none.cast("long").alias("turn"), none.cast("binary").alias("digest"),
                         none.cast("string").alias("role"), none.cast("string").alias("text"))
    rows = heads.unionByName(said).repartition("conversation").sortWithinPartitions("conversation", F.col("edits").isNull(), "turn", "digest")

    def applied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = _repaired(row for batch in batches for row in batch.itertuples(index=False, name=None))
        while part := list(islice(stream, 5000)):
            yield pd.DataFrame(part, columns=["conversation", "role", "text"])

    return rows.select("conversation", "edits", "role", "text").mapInPandas(applied, "conversation string, role string, text string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """sha256 of each conversation's lines ``role:text``, from the result of repaired_turns."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for conversation, role, text in batch.itertuples(index=False, name=None):
                if conversation != now:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = conversation, sha256()
                    state.update(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conversation", "repaired_sha256"])
        if state:
            yield pd.DataFrame([(now, state.hexdigest())], columns=["conversation", "repaired_sha256"])

    return repaired.mapInPandas(hashed, "conversation string, repaired_sha256 string")
