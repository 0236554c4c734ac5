"""Grading recorded agent answers against the expected cells of the golden
questions, and scoring each run.

Everything is keyed by (run_id, question_id) and computed as one plan: there
is no driver loop over runs or questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.compare import (
    ABS_TOL, REL_TOL, normalized_cells, strict_equal, tolerant_equal,
)
from martforge.plans.common import job
from martforge.sources.answers import answer_records, flatten_results
from martforge.sources.sinks import default_output_dir, publish_table, store

ANSWERABLE = (1, 37)
PASSING = ("strict", "column_tolerant", "approximate", "declined_ok", "judge_pass")


def _out(t, out_dir):
    return out_dir or default_output_dir(t.spark, "grading", t.root)


@job
def read_answers(t, out_dir=None, publish=True):
    """Answer records flattened to one row per result cell; written as table answer_cells."""
    cells = flatten_results(answer_records(t.agent_answers))
    return publish_table(cells, "answer_cells", _out(t, out_dir)) if publish else cells


def compared_records(t, answerable=ANSWERABLE) -> DataFrame:
    """Records of answerable questions with a result and no error."""
    records = answer_records(t.agent_answers)
    return records.filter(
        F.col("question_id").between(*answerable) & F.col("agent_result").isNotNull() & F.col("error").isNull()
    )


def _cells_of(t, records: DataFrame):
    """Normalized answer cells of the records, and the expected cells of each
    answerable question (once per question, not once per record)."""
    # Stored, since parsing the results is the slow part and each comparison reads the cells again.
    answers = store(normalized_cells(flatten_results(records)), "answer-cells")
    expected = normalized_cells(t.reference_cells.dropDuplicates())
    return answers, expected


def _expected_per_record(records: DataFrame, expected: DataFrame) -> DataFrame:
    return records.select("run_id", "question_id").join(expected, "question_id", "inner")


def _with_row_counts(flags: DataFrame, records: DataFrame, expected: DataFrame) -> DataFrame:
    """Turn flags off where an answer has another number of rows than expected.
    Rows are objects of the result array, so empty objects count, though they have no cells."""
    wanted = expected.groupBy("question_id").agg((F.max("row_pos") + 1).alias("_wanted"))
    counts = records.select("run_id", "question_id", F.json_array_length("agent_result").alias("_rows")).join(
        wanted, "question_id", "left").select(
        "run_id", "question_id", (F.coalesce("_rows", F.lit(0)) == F.coalesce("_wanted", F.lit(0))).alias("_same"))
    names = [c for c in flags.columns if c not in ("run_id", "question_id")]
    return flags.join(counts, ["run_id", "question_id"]).select(
        "run_id", "question_id", *((F.col(c) & F.col("_same")).alias(c) for c in names))


def comparisons(t, rel_tol=REL_TOL, abs_tol=ABS_TOL, answerable=ANSWERABLE) -> DataFrame:
    """strict, column_tolerant and approximate for every compared record."""
    records = compared_records(t, answerable)
    answers, expected = _cells_of(t, records)
    keys = records.select("run_id", "question_id")
    strict = keys.join(
        strict_equal(answers, _expected_per_record(records, expected)), ["run_id", "question_id"], "left"
    ).withColumn(
        # No cell on either side: two empty results are equal.
        "strict", F.coalesce(F.col("strict"), F.lit(True))
    )
    tolerant = tolerant_equal(answers, expected, keys, rel_tol, abs_tol)
    return _with_row_counts(strict.join(tolerant, ["run_id", "question_id"]), records, expected)


@job
def compare_strict(t):
    """Per answered question: same names and order, same row order, same values."""
    records = compared_records(t)
    answers, expected = _cells_of(t, records)
    keys = records.select("run_id", "question_id")
    # A record with no cell on either side compares two empty results: equal.
    return _with_row_counts(keys.join(
        strict_equal(answers, _expected_per_record(records, expected)), ["run_id", "question_id"], "left"
    ).select(
        "run_id", "question_id", F.coalesce(F.col("strict"), F.lit(True)).alias("strict")
    ), records, expected)


@job
def compare_column_tolerant(t):
    """Per answered question: same bag of rows under some pairing of columns."""
    records = compared_records(t)
    answers, expected = _cells_of(t, records)
    return _with_row_counts(
        tolerant_equal(answers, expected, records.select("run_id", "question_id"), approximate=False), records, expected)


@job
def compare_approximate(t, rel_tol=REL_TOL, abs_tol=ABS_TOL):
    """Per answered question: rows and columns pair up with numbers within tolerance."""
    records = compared_records(t)
    answers, expected = _cells_of(t, records)
    return _with_row_counts(
        tolerant_equal(answers, expected, records.select("run_id", "question_id"), rel_tol, abs_tol).drop(
            "column_tolerant"), records, expected)


def usable_verdicts(t) -> DataFrame:
    """Outside verdicts that say pass or fail, repeated rows once; other words are ignored."""
    return t.judge_verdicts.dropDuplicates().select(
        "run_id",
        F.trim(F.col("question_id")).try_cast("bigint").alias("question_id"),
        F.lower(F.trim(F.col("verdict"))).alias("verdict"),
        "judged_at",
    ).filter(F.col("verdict").isin("pass", "fail"))


def latest_verdicts(t) -> DataFrame:
    """Latest outside verdict per (run, question)."""
    return usable_verdicts(t).groupBy("run_id", "question_id").agg(
        F.max_by("verdict", F.struct("judged_at", "verdict")).alias("judge")
    )


def graded(t, rel_tol=REL_TOL, abs_tol=ABS_TOL, answerable=ANSWERABLE) -> DataFrame:
    """Every run times every golden question with its verdict and pass flag."""
    golden = t.golden_questions.select("id", "category", "difficulty").dropDuplicates(["id"])
    # One row holding all question ids, attached to every run.
    ids = golden.agg(F.collect_set("id")).scalar()
    grid = t.agent_answers.select("run_id").distinct().select("run_id", F.explode(ids).alias("question_id"))
    records = answer_records(t.agent_answers).select(
        "run_id", "question_id", "error", "declined_or_clarified", F.lit(True).alias("_has_record")
    )
    joined = (
        grid.join(records, ["run_id", "question_id"], "left")
        .join(comparisons(t, rel_tol, abs_tol, answerable), ["run_id", "question_id"], "left")
        .join(latest_verdicts(t), ["run_id", "question_id"], "left")
    )
    q = F.col("question_id")
    answerable_q = q.between(*answerable)
    verdict = (
        F.when(F.col("_has_record").isNull() | F.col("error").isNotNull(), "fail")
        .when(~answerable_q, F.when(F.col("declined_or_clarified"), "declined_ok").otherwise("fail"))
        .when(F.col("declined_or_clarified"), "fail")
        .when(F.col("strict"), "strict")
        .when(F.col("column_tolerant"), "column_tolerant")
        .when(F.col("approximate"), "approximate")
        .when(F.col("judge") == "pass", "judge_pass")
        .when(F.col("judge") == "fail", "judge_fail")
        .otherwise("needs_review")
    )
    out = joined.select("run_id", "question_id", verdict.alias("verdict"))
    return out.withColumn("passed", F.col("verdict").isin(*PASSING))


@job
def grade_answers(t, out_dir=None, publish=True):
    """One verdict per run and golden question; written as table answer_grades."""
    grades = graded(t)
    return publish_table(grades, "answer_grades", _out(t, out_dir)) if publish else grades


def _scorecard(grades: DataFrame, golden: DataFrame) -> DataFrame:
    g = grades.join(golden.select(F.col("id").alias("question_id"), "category", "difficulty"), "question_id", "left")
    groups = F.explode(F.array(
        F.struct(F.lit("all").alias("group_kind"), F.lit("all").alias("group_value")),
        F.struct(F.lit("category").alias("group_kind"), F.col("category").alias("group_value")),
        F.struct(F.lit("difficulty").alias("group_kind"), F.col("difficulty").alias("group_value")),
    ))
    rows = g.select("run_id", groups.alias("g"), "passed").select("run_id", "g.*", "passed")
    agg = rows.groupBy("run_id", "group_kind", "group_value").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(F.col("passed")).cast("bigint").alias("passed")
    )
    return agg.withColumn("pass_rate", F.col("passed") / F.col("questions"))


@job
def scorecard(t, out_dir=None, publish=True):
    """Pass counts and rates per run: overall, by category and by difficulty;
    written as table answer_scorecard."""
    card = _scorecard(graded(t), t.golden_questions.dropDuplicates(["id"]))
    return publish_table(card, "answer_scorecard", _out(t, out_dir)) if publish else card


@job
def evaluate_agent_runs(t, out_dir=None):
    """Grade every run on all golden questions, write the grades and the
    scorecard tables, and return one summary row per run."""
    out = _out(t, out_dir)
    grades = publish_table(graded(t), "answer_grades", out)
    publish_table(_scorecard(grades, t.golden_questions.dropDuplicates(["id"])), "answer_scorecard", out)
    models = t.agent_answers.groupBy("run_id").agg(F.min("model").alias("model"))
    summary = grades.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("passed")).cast("bigint").alias("passed"),
        F.count_if(F.col("verdict") == "needs_review").cast("bigint").alias("needs_review"),
        F.count_if(F.col("verdict").isin("fail", "judge_fail")).cast("bigint").alias("failed"),
    )
    return summary.join(models, "run_id", "left").select(
        "run_id", "model", "questions", "passed", "needs_review", "failed",
        (F.col("passed") / F.col("questions")).alias("pass_rate"),
    )


@job
def prepare_judge_requests(t, out_dir=None):
    """Answers that no comparison or outside verdict has settled, each with its
    question and expected cells; written as table judge_requests."""
    open_ = graded(t).filter(F.col("verdict") == "needs_review").select("run_id", "question_id")
    records = answer_records(t.agent_answers).select("run_id", "question_id", "agent_result", "agent_response")
    questions = t.golden_questions.dropDuplicates(["id"]).select(F.col("id").alias("question_id"), "question")
    expected = t.reference_cells.dropDuplicates().groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("row_pos", "col_pos", "col_name", "value"))).alias("expected_cells"))
    none = F.array().cast("array<struct<row_pos:int,col_pos:int,col_name:string,value:string>>")
    requests = open_.join(records, ["run_id", "question_id"]).join(questions, "question_id").join(
        expected, "question_id", "left")
    return publish_table(requests.select(
        "run_id", "question_id", "question", F.coalesce("expected_cells", none).alias("expected_cells"),
        "agent_result", "agent_response"), "judge_requests", _out(t, out_dir))


@job
def detect_agent_regressions(t, out_dir=None):
    """Questions that a model's run newly fails or newly passes, compared with the
    model's run before it; written as table agent_regressions."""
    out = _out(t, out_dir)
    grades = publish_table(graded(t), "answer_grades", out)
    runs = t.agent_answers.groupBy("run_id").agg(F.min("model").alias("model"), F.min("timestamp").alias("started_at"))
    before = F.lag("run_id").over(Window.partitionBy("model").orderBy("started_at", "run_id"))
    pairs = runs.withColumn("previous_run_id", before).filter(F.col("previous_run_id").isNotNull())
    previous = grades.select(F.col("run_id").alias("previous_run_id"), "question_id",
                             F.col("verdict").alias("previous_verdict"), F.col("passed").alias("_passed_before"))
    both = grades.join(pairs, "run_id").join(previous, ["previous_run_id", "question_id"])
    changes = both.filter(F.col("passed") != F.col("_passed_before")).select(
        "run_id", "question_id", "model", "previous_run_id",
        F.when(F.col("passed"), "fixed").otherwise("regressed").alias("change"), "previous_verdict", "verdict")
    return publish_table(changes, "agent_regressions", out)
