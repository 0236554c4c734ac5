"""Mixing sources to target weights when documents may belong to several sources.

Documents are added up by the set of sources they belong to. A min-cost flow
over these few totals routes words to the sources' quotas; each repetition of
a document costs more than the last, so words are repeated only where a quota
needs it. Seeded ranges of document hashes then decide which documents take
the last, partial repetition. A few documents of each group are kept back: they
settle what is still missing, by the sums that their repetitions can reach.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martforge.llm.common import SPACE, document_key, free_name, read_documents, store

MAX_COPIES = 3
SEED = 7
#: Ranges into which documents are hashed; a group's partial repetition ends inside one of them.
RANGES = 1 << 16
#: Documents of each group that settle its total: so many of its largest, and as many by hash.
SETTLERS = 16
#: Sums of settlers are told apart to this share of their size.
PRECISION = 1 << 20


def quotas(sizes: dict[str | None, float], weights: dict[str | None, float],
           copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Share out the sum of ``sizes`` by weight, no source above ``copies`` times its size.

    What a full source cannot take goes to the others by their weights.
    """
    target, left, total = {}, set(sizes), float(sum(sizes.values()))
    while left:
        unit = max(0.0, total - sum(target.values())) / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * unit > copies * sizes[s]}
        target |= {s: float(copies * sizes[s]) if s in full else weights[s] * unit for s in full or left}
        left = left - full if full else set()
    return target


def route(groups: dict[tuple, int], target: dict[str | None, float], copies: int = MAX_COPIES) -> dict[tuple, float]:
    """Words to take from each group (a tuple of sources) so that the quotas fill at least cost.

    The k-th repetition of a word costs k - 1. Augments along cheapest paths;
    the network has a node for each group and each source.
    """
    room: dict = defaultdict(dict)  # room[a][b]: capacity left from a to b
    cost: dict = {}

    def arc(a, b, capacity: float, price: int) -> None:
        room[a][b], cost[a, b] = capacity, price
        room[b].setdefault(a, 0.0)
        cost[b, a] = -price

    for group, size in groups.items():
        for k in range(copies):
            arc("start", ("copy", group, k), size, k)
            arc(("copy", group, k), ("group", group), size, 0)
        for source in group:
            arc(("group", group), ("source", source), math.inf, 0)
    for source, quota in target.items():
        arc(("source", source), "end", quota, 0)
    while True:
        best, came, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-6 and best[a] + cost[a, b] < best.get(b, math.inf):
                    best[b], came[b] = best[a] + cost[a, b], a
                    queue.append(b)
        if "end" not in came:
            return {g: sum(room["copy", g, k]["start"] for k in range(copies)) for g in groups}
        path = ["end"]
        while path[-1] != "start":
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def settle(sizes: list[int], wanted: float, whole: int, copies: int) -> list[int]:
    """How often to take each document so that the words come as near ``wanted`` as they can.

    Documents are taken ``whole`` times or once more if that reaches the total,
    else any number of times up to ``copies``.
    """
    unit = max(1, copies * sum(sizes) // PRECISION)
    steps, goal = [round(size / unit) for size in sizes], max(0, round(wanted / unit))
    best: tuple = ()
    for choices in (range(whole, min(copies, whole + 1) + 1), sorted(range(copies + 1), key=lambda c: abs(c - whole - 0.5))):
        reach = [1]  # bit n of the k-th number is set if the first k documents can add up to n
        for step in steps:
            reach.append(0)
            for c in choices:
                reach[-1] |= reach[-2] << c * step
        below, above = reach[-1] & (1 << goal + 1) - 1, reach[-1] >> goal
        sums = [below.bit_length() - 1] * (below > 0) + [goal + (above & -above).bit_length() - 1] * (above > 0)
        total = min(sums, key=lambda n: abs(n - goal))
        if not best or abs(total - goal) < abs(best[0] - goal):
            best = total, choices, reach
        if total == goal:
            break
    left, choices, reach = best
    taken = []
    for k in reversed(range(len(steps))):
        c = next(c for c in choices if left >= c * steps[k] and reach[k] >> left - c * steps[k] & 1)
        taken.append(c)
        left -= c * steps[k]
    return taken[::-1]


def _chosen_copies(sized: DataFrame, plan: DataFrame, copies: int) -> DataFrame:
    """doc_id, grp and copies where these differ from the group's ``whole``.

    Of all documents but the settlers, a seeded choice comes near the group's
    share. Sizes are added up by hash range; only the range in which the sum is
    reached is looked at document by document. The settlers make up the rest.
    """
    partial = plan.filter("part > 0")
    items = sized.groupBy("doc_id", "grp").agg(F.sum("size").alias("size")).filter("size > 0")
    items = store(items.join(F.broadcast(partial), items["grp"].eqNullSafe(partial["plan_grp"])).select(
        "doc_id", "grp", "size", "whole", (F.col("part") / F.col("group_size")).alias("share"), F.xxhash64("doc_id", F.lit(SEED)).alias("h")), "items")
    first = lambda *order: items.withColumn("n", F.row_number().over(W.partitionBy("grp").orderBy(*order, "h", "doc_id"))).filter(
        F.col("n") <= SETTLERS).drop("n")
    settlers = store(first(F.desc("size")).unionByName(first()).distinct(), "settlers")
    kept_back = settlers.select(F.col("doc_id").alias("s_id"), F.col("grp").alias("s_grp"))
    others = items.join(kept_back, F.col("doc_id").eqNullSafe(F.col("s_id")) & (F.col("grp") == F.col("s_grp")), "left_anti").withColumn("range", F.pmod("h", F.lit(RANGES)))

    ranges, group = others.groupBy("grp", "range").agg(F.sum("size").alias("in_range")), W.partitionBy("grp")
    ranges = ranges.select(F.col("grp").alias("r_grp"), F.col("range").alias("r"), F.sum("in_range").over(group).alias("all"), (
        F.sum("in_range").over(group.orderBy("range")) - F.col("in_range")).alias("before"))
    placed = others.join(ranges, (others["grp"] == ranges["r_grp"]) & (others["range"] == ranges["r"])).withColumn("goal", F.col("share") * F.col("all"))
    inside = F.sum("size").over(W.partitionBy("grp", "range").orderBy("h", "doc_id"))
    extra = store(placed.filter("before < goal").withColumn("sofar", F.col("before") + inside).filter(
        F.col("sofar") - F.col("size") / 2 <= F.col("goal")).select("doc_id", "grp", "size", (F.col("whole") + 1).alias("copies")), "one-more")

    have = extra.groupBy(F.col("grp").alias("h_grp")).agg(F.sum("size").alias("have"))
    every = others.groupBy(F.col("grp").alias("o_grp")).agg(F.sum("size").alias("others"))
    sets = settlers.groupBy("grp", "whole", "share").agg(F.array_sort(F.collect_list(F.struct("h", "doc_id", "size"))).alias("s"))
    sets = sets.join(have, sets["grp"] == have["h_grp"], "left").join(every, sets["grp"] == every["o_grp"], "left")
    own = F.aggregate("s", F.lit(0).cast("long"), lambda n, d: n + d["size"])
    #: Of the words beyond the whole copies, those that the others have not taken.
    missing = F.col("share") * (own + F.coalesce("others", F.lit(0))) - F.coalesce("have", F.lit(0))

    def settled(sizes: pd.Series, wanted: pd.Series, whole: pd.Series) -> pd.Series:
        return pd.Series([settle([int(n) for n in row], *rest, copies) for row, *rest in zip(sizes, wanted, whole)], dtype=object)

    counts = F.pandas_udf(settled, "array<int>")("s.size", F.col("whole") * own + missing, "whole")
    rows = sets.select("grp", F.explode(F.arrays_zip("s", counts.alias("n"))).alias("r")).select("r.s.doc_id", "grp", F.col("r.n").alias("copies"))
    return extra.select("doc_id", "grp", "copies").unionByName(rows)


def mix(docs: DataFrame, sources: Column, size: Column, weights: dict | None = None,
        id_col: str = "doc_id", copies: int = MAX_COPIES) -> DataFrame:
    """For each row: doc_id, grp (its sources), size, group_size, target, copies.

    ``sources`` is an array, ``size`` a count of words. Without ``weights`` the
    sources, by code point and NULL last, weigh 1, 2, 3 and so on in turn.
    ``target`` adds up the quotas of the row's sources. ``copies`` says how often
    the mix takes the document: 0 to ``copies``. Rows that share an id take the
    same number. The choice depends on ids and sizes only, so reruns agree.
    ``weights`` must name every source that occurs. The totals by group reach
    Spark's driver: one row for each set of sources.
    """
    sized = store(docs.select(docs[id_col].alias("doc_id"), F.array_sort(F.array_distinct(sources)).alias("grp"),
                              F.coalesce(size, F.lit(0)).cast("long").alias("size")), "sizes")
    groups = {tuple(r["grp"]): r["n"] for r in sized.groupBy("grp").agg(F.sum("size").alias("n")).collect()}
    totals: dict = defaultdict(float)
    for group, n in groups.items():
        for source in group:
            totals[source] += n / len(group)
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    if weights and (unknown := set(names) - set(weights)):
        raise ValueError(f"no weight for sources {sorted(map(str, unknown))}")
    target = quotas(totals, weights or {s: 1 + k % 3 for k, s in enumerate(names)}, copies)
    plan = []
    for group, words in route(groups, target, copies).items():
        whole = min(copies, int((words + 1e-3) // groups[group])) if groups[group] else 1
        part = max(0.0, words - whole * groups[group]) if whole < copies else 0.0
        plan.append((list(group), groups[group], float(sum(target[s] for s in group)), whole, part))
    plan = docs.sparkSession.createDataFrame(
        plan, "plan_grp array<string>, group_size long, target double, whole int, part double")
    chosen = _chosen_copies(sized, plan, copies).toDF("chosen_id", "chosen_grp", "chosen")
    return sized.join(F.broadcast(plan), sized["grp"].eqNullSafe(plan["plan_grp"])).join(
        chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("grp") == F.col("chosen_grp")), "left").select(
        "doc_id", "grp", "size", "group_size", "target", F.coalesce("chosen", "whole").alias("copies"))


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+", -1), ""))


def repeat_to_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    Rows are told apart by id, text and source, so ids may be missing or shared.
    """
    times, key = free_name(docs, "times"), free_name(docs, "key")
    keyed = docs.withColumn(key, F.struct(document_key(docs, id_col, text_col).alias("document"), docs[source_col].alias("source")))
    plan = mix(keyed, F.array(keyed[source_col]), word_count(keyed[text_col]), id_col=key).filter(
        "copies > 0").select(F.col("doc_id").alias(times + "_id"), F.col("copies").alias(times)).distinct()
    joined = keyed.join(plan, keyed[key] == plan[times + "_id"])
    return joined.withColumn(times, F.explode(F.array_repeat(F.lit(0), F.col(times)))).select(*docs.columns)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes from it."""
    docs = read_documents(spark, root)
    return mix(docs, F.array("source"), word_count(F.col("text"))).select(
        "doc_id", "size", F.col("group_size").alias("source_size"), "target",
        (F.col("copies") * F.col("size")).alias("taken"))
