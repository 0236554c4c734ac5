"""Comparing result sets given as cells (row_pos, col_pos, col_name, value).

Results are compared, never query text. A number becomes its digits and
exponent, so 1, 1.00 and 1e0 are equal and numbers of any length stay apart;
anything else is compared as the exact string; NULL equals only NULL.

* strict: same column names in the same order, same row order, same values.
  A full outer join of the two cell sets on (row, column).
* column-tolerant: some one-to-one pairing of columns makes the two bags of
  rows equal (names and orders play no part). Columns must pair with columns
  of the same bag of values. Where no two columns share a bag, the pairing is
  known, and bags of rows are compared by sums of hashes; no answer is gathered.
* approximate: some pairing of columns and some pairing of rows makes every
  paired cell match, numbers within a tolerance.

What this leaves open needs a search over pairings, which relational operators
cannot express: column-tolerant answers with several columns of the same bag,
and approximate ones of the right shape. Only they are gathered, one list of
cells for each answer, and searched in ``mapInPandas``. The search is exact.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The Python functions below run inside Spark tasks; shipping them by value
# lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
REL_TOL = 1e-4
ABS_TOL = 1e-9
KEYS = ("run_id", "question_id")


def exact_number(text: Column) -> Column:
    """A number's sign, digits without outer zeros, and power of ten: equal for equal values of any length."""
    mantissa = F.regexp_extract(text, r"^[+-]?([\d.]+)", 1)
    power = F.coalesce(F.regexp_extract(text, r"[eE]\+?(-?\d+)$", 1).try_cast("decimal(38,0)"), F.lit(0))
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    short = F.rtrim(digits, F.lit("0"))
    power = power - F.length(F.regexp_extract(mantissa, r"\.(\d*)", 1)) + F.length(digits) - F.length(short)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(short == "", "0").otherwise(F.concat(sign, F.ltrim(short, F.lit("0")), F.lit("e"), power.cast("string")))


def normalized_cells(cells: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``dbl`` (the number as a double, or NULL) and ``norm`` (a text equal
    for equal values: 'n:' and the exact number, or 's:' and the string)."""
    v = F.col(value_col)
    is_number = v.rlike(NUMBER_PATTERN)
    norm = F.when(is_number, F.concat(F.lit("n:"), exact_number(v))).when(v.isNotNull(), F.concat(F.lit("s:"), v))
    return cells.withColumn("dbl", F.when(is_number, v.try_cast("double"))).withColumn("norm", norm)


def strict_equal(answers: DataFrame, expected: DataFrame, keys=("run_id", "question_id")) -> DataFrame:
    """Per record key: True when the cells agree position by position, names included.

    ``answers`` and ``expected`` hold normalized cells keyed by ``keys``;
    ``expected`` is already expanded to every record that is compared.
    """
    keys = list(keys)
    a = answers.select(*keys, "row_pos", "col_pos", F.col("col_name").alias("a_name"), F.col("norm").alias("a_norm"))
    e = expected.select(*keys, "row_pos", "col_pos", F.col("col_name").alias("e_name"), F.col("norm").alias("e_norm"))
    joined = a.join(e, keys + ["row_pos", "col_pos"], "full_outer")
    bad = (
        F.col("a_name").isNull() | F.col("e_name").isNull()
        | (F.col("a_name") != F.col("e_name")) | ~F.col("a_norm").eqNullSafe(F.col("e_norm"))
    )
    return joined.groupBy(*keys).agg((F.count_if(bad) == 0).alias("strict"))


# ----------------------------------------------------------------- column-tolerant, in Spark


def _hash(*values: Column | str) -> Column:
    return F.xxhash64(*values).cast("decimal(20,0)")


def _shapes(cells: DataFrame, keys: list[str]) -> DataFrame:
    """For each result its numbers of rows and columns, and sums of hashes that are the same for equal content.

    Each column is named by its bag of values: two sums of hashes, in any order.
    A row is then the bag of its values with the names of their columns, and the
    content the bag of rows. ``unclear`` tells that several columns share a name,
    so that equal content proves nothing. One shuffle serves all steps.
    """
    column, two = Window.partitionBy(*keys, "col_pos"), F.lit(2)
    named = cells.repartition(*keys).withColumn(
        "bag", F.struct(F.sum(_hash("norm")).over(column), F.sum(_hash("norm", two)).over(column)))
    rows = named.groupBy(*keys, "row_pos").agg(
        F.count("*").alias("cells"), F.max("col_pos").alias("last"), F.size(F.collect_set("bag")).alias("names"),
        F.sum(_hash("bag", "norm")).alias("row"), F.sum(_hash("bag", "norm", two)).alias("row2"))
    return rows.groupBy(*keys).agg(
        F.struct(F.max("row_pos"), F.max("last")).alias("shape"), F.struct(F.sum(_hash("row", "row2")), F.sum(_hash("row2", "row"))).alias("content"),
        (F.sum("cells") == (F.max("row_pos") + 1) * (F.max("last") + 1)).alias("filled"), F.bool_or(F.col("names") < F.col("cells")).alias("unclear"))


def _compared(answers: DataFrame, expected: DataFrame, records: DataFrame) -> DataFrame:
    """Each record with same_shape and same_content (of rows under columns named by their bags), and unclear."""
    a, e = _shapes(answers, list(KEYS)), _shapes(expected, ["question_id"])
    e = e.select("question_id", *(F.col(c).alias("e_" + c) for c in ("shape", "filled", "content")))
    joined = records.select(*KEYS).join(a, list(KEYS), "left").join(e, "question_id", "left")
    empty = F.col("shape").isNull() & F.col("e_shape").isNull()
    same = empty | F.coalesce((F.col("shape") == F.col("e_shape")) & F.col("filled") & F.col("e_filled"), F.lit(False))
    return joined.select(*KEYS, same.alias("same_shape"), (same & F.col("content").eqNullSafe(F.col("e_content"))).alias("same_content"),
                         F.coalesce("unclear", F.lit(False)).alias("unclear"))


def tolerant_equal(answers: DataFrame, expected: DataFrame, records: DataFrame, rel_tol=REL_TOL, abs_tol=ABS_TOL,
                   approximate: bool = True) -> DataFrame:
    """Per record (run_id, question_id): column_tolerant and, if wanted, approximate.

    ``answers`` holds normalized cells keyed by (run_id, question_id),
    ``expected`` those of each question_id. Two results without cells are equal.
    Equal results also match approximately; only what is open is searched.
    """
    compared = _compared(answers, expected, records)
    settled = F.col("same_content") & ~F.col("unclear")
    open_ = compared.filter(F.col("same_shape" if approximate else "same_content") & ~settled).select(*KEYS, "same_content")
    lists = lambda cells, keys, to: cells.groupBy(*keys).agg(F.collect_list(F.struct("row_pos", "col_pos", "norm", "dbl")).alias(to))
    joined = open_.join(lists(answers, KEYS, "a"), list(KEYS)).join(lists(expected, ["question_id"], "e"), "question_id")

    def search(batches):
        for batch in batches:
            found = []
            for a, e, likely in zip(batch["a"], batch["e"], batch["same_content"]):
                a, e = _grid(a), _grid(e)
                exact = bool(likely) and exact_match(a, e)
                found.append((exact, exact or approximate and approximate_match(a, e, rel_tol, abs_tol)))
            yield pd.concat([batch[list(KEYS)], pd.DataFrame(found, columns=["exact", "near"], index=batch.index)], axis=1)

    searched = joined.select(*KEYS, "a", "e", "same_content").mapInPandas(
        search, "run_id string, question_id long, exact boolean, near boolean")
    flags = [(settled | F.coalesce("exact", F.lit(False))).alias("column_tolerant")]
    if approximate:
        flags.append((settled | F.coalesce("near", F.lit(False))).alias("approximate"))
    return compared.join(searched, list(KEYS), "left").select(*KEYS, *flags)


# ----------------------------------------------------------------- search for a pairing of rows and columns


Grid = list[list[tuple]]


def _grid(cells) -> Grid:
    """Rows of cells, each a number (or None) and a text (or None)."""
    rows = defaultdict(dict)
    for c in cells:
        number = c["dbl"]
        rows[c["row_pos"]][c["col_pos"]] = (None if number is None or number != number else float(number), c["norm"])
    return [[row[k] for k in sorted(row)] for _, row in sorted(rows.items())]


def _turned(grid: Grid) -> Grid:
    return [list(column) for column in zip(*grid)]


def _same_bag(a: Grid, e: Grid) -> bool:
    return Counter(tuple(c[1] for c in row) for row in a) == Counter(tuple(c[1] for c in row) for row in e)


def _text_labels(cells: list[tuple]) -> list:
    return [c[1] for c in cells]


def _near_labels(cells: list[tuple], rel_tol: float, abs_tol: float) -> list:
    """The same label for cells that may match: equal texts, and numbers joined by steps within the tolerance."""
    numbers, label, before = {}, 0, None
    for x in sorted({c[0] for c in cells if c[0] is not None}):
        if before is not None and rel_tol < 1 and not _close(before, x, rel_tol * (1 + 1e-9), abs_tol * (1 + 1e-9)):
            label += 1
        numbers[x], before = label, x
    return [c[1] if c[0] is None else numbers[c[0]] for c in cells]


def _refined(grids: tuple[Grid, Grid], rows: tuple[list, list], columns: tuple[list, list], labels: Callable):
    """Split classes of rows and of columns until those of a class behave alike.

    A row's class follows from its cells' labels under the columns' classes, and
    the other way round. Cells are labelled within their class of row and
    column. None if the two results have different numbers in a class.
    """
    sizes = None
    while sizes != (sizes := (len(set(rows[0])), len(set(columns[0])))):
        met = defaultdict(list)
        for side in (0, 1):
            for r, row in enumerate(grids[side]):
                for c, cell in enumerate(row):
                    met[rows[side][r], columns[side][c]].append((cell, side, r, c))
        seen = [[[[] for _ in of[side]] for side in (0, 1)] for of in (rows, columns)]
        for (row_class, column_class), places in met.items():
            for label, (_, side, r, c) in zip(labels([p[0] for p in places]), places):
                seen[0][side][r].append((column_class, str(label)))
                seen[1][side][c].append((row_class, str(label)))
        named = []
        for of, cells in zip((rows, columns), seen):
            numbers: dict = {}
            named.append(tuple([numbers.setdefault((was, *sorted(found)), len(numbers)) for was, found in zip(of[side], cells[side])]
                               for side in (0, 1)))
        rows, columns = named
        if any(Counter(mine) != Counter(theirs) for mine, theirs in named):
            return None
    return rows, columns


def _pair_up(a: Grid, e: Grid, rows: tuple[list, list], columns: tuple[list, list], labels: Callable, rows_fit: Callable) -> bool:
    """Is there a pairing of rows and one of columns, within their classes, under which all cells match?

    Once either pairing is known, ``rows_fit`` decides. Until then one member of
    the smallest open class is paired with each possible partner in turn, which
    splits other classes.
    """
    refined = _refined((a, e), rows, columns, labels)
    if refined is None:
        return False
    rows, columns = refined
    open_ = []
    for (mine, theirs), turned in ((columns, False), (rows, True)):
        sizes = Counter(mine)
        if len(sizes) == len(mine):
            order = [theirs.index(c) for c in mine]
            a, e = (_turned(a), _turned(e)) if turned else (a, e)
            return rows_fit(a, [[row[k] for k in order] for row in e])
        open_.append(min((n, c) for c, n in sizes.items() if n > 1) + (turned,))
    _, chosen, turned = min(open_)
    (mine, theirs), lines = (rows, e) if turned else (columns, _turned(e))
    first, tried = mine.index(chosen), []
    paired = [-1 if k == first else c for k, c in enumerate(mine)]
    for k, c in enumerate(theirs):
        if c == chosen and lines[k] not in tried:
            tried.append(lines[k])
            split = paired, [-1 if j == k else c for j, c in enumerate(theirs)]
            if _pair_up(a, e, *((split, columns) if turned else (rows, split)), labels, rows_fit):
                return True
    return False


def _match(a: Grid, e: Grid, labels: Callable, rows_fit: Callable) -> bool:
    if len(a) != len(e) or {*map(len, a)} != {*map(len, e)} or len({*map(len, a)}) > 1:
        return False
    if not a:
        return True
    same = lambda n: ([0] * n, [0] * n)
    return _pair_up(a, e, same(len(a)), same(len(a[0])), labels, rows_fit)


def exact_match(a: Grid, e: Grid) -> bool:
    """Bag equality of rows under some one-to-one pairing of columns."""
    return _match(a, e, _text_labels, _same_bag)


def _close(x, y, rel_tol, abs_tol) -> bool:
    return x == y or abs(x - y) <= max(abs_tol, rel_tol * max(abs(x), abs(y)))


def _numbers_by_text(rows) -> dict:
    """The numbers of each row, gathered under its other cells. Cells are (number or None, text or None)."""
    found = defaultdict(list)
    for row in rows:
        is_number = [c[0] is not None and c[1] is not None for c in row]
        found[tuple(n or c[1] for n, c in zip(is_number, row))].append(tuple(c[0] for n, c in zip(is_number, row) if n))
    return found


def _all_placed(xs, ys, rel_tol, abs_tol) -> bool:
    """Can every vector of ``xs`` get one of ``ys`` of its own, close in each number?

    Equal vectors are handled together with their counts. Vectors are placed
    one after the other; placed ones move on where that makes room.
    """
    near = lambda x, y: all(_close(p, q, rel_tol, abs_tol) for p, q in zip(x, y))
    if all(map(near, sorted(xs), sorted(ys))):
        return True
    left, right = list(Counter(xs).items()), sorted(Counter(ys).items())
    first = [y[0] for y, _ in right]
    partners = []
    for x, _ in left:
        reach = max(abs_tol, 2 * rel_tol * abs(x[0])) * (1 + 1e-9)  # enough for any tolerance up to a half
        lo, hi = (bisect_left(first, x[0] - reach), bisect_right(first, x[0] + reach)) if rel_tol <= 0.5 else (0, len(right))
        partners.append([j for j in range(lo, hi) if near(x, right[j][0])])
    free = [n for _, n in right]
    placed = [Counter() for _ in right]  # placed[j][i]: how many of left i are at right j
    for i, (_, count) in enumerate(left):
        while count:
            came, via, queue, end = {}, {i: None}, deque([i]), None
            while queue and end is None:
                at = queue.popleft()
                for j in partners[at]:
                    if j not in came:
                        came[j] = at
                        if free[j]:
                            end = j
                            break
                        for k, n in placed[j].items():
                            if n and k not in via:
                                via[k] = j
                                queue.append(k)
            if end is None:
                return False
            # Follow the path back: each vector on it moves to the next place.
            moves = []
            while end is not None:
                moves.append((came[end], via[came[end]], end))
                end = moves[-1][1]
            step = min([count, free[moves[0][2]], *(placed[source][k] for k, source, _ in moves[:-1])])
            free[moves[0][2]] -= step
            count -= step
            for k, source, to in moves:
                placed[to][k] += step
                if source is not None:
                    placed[source][k] -= step
    return True


def approximate_match(a: Grid, e: Grid, rel_tol=REL_TOL, abs_tol=ABS_TOL) -> bool:
    """Some pairing of columns and of rows makes every paired cell match."""

    def rows_fit(a, e):
        a, e = _numbers_by_text(a), _numbers_by_text(e)
        return {k: len(v) for k, v in a.items()} == {k: len(v) for k, v in e.items()} and all(
            _all_placed(xs, e[text], rel_tol, abs_tol) for text, xs in a.items() if xs[0])

    return _match(a, e, lambda cells: _near_labels(cells, rel_tol, abs_tol), rows_fit)
