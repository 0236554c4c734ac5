"""Choosing the agent's model, and checking the judge of its answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from martforge.functions.rules import ratio
from martforge.plans.common import job
from martforge.plans.grading import graded, usable_verdicts
from martforge.sources.answers import answer_records
from martforge.sources.sinks import default_output_dir, publish_table


@job
def judge_agreement(t):
    """Per way in which comparison found answers right ('none': it did not settle them),
    the judge's verdicts on them, how many answers it both passed and failed, and the
    share of passes, which should be near 1 where comparison settled the answer."""
    settled = F.when(F.col("verdict").isin("strict", "column_tolerant", "approximate"), F.col("verdict")).when(
        F.col("verdict").isin("judge_pass", "judge_fail"), "none")
    grades = graded(t).select("run_id", "question_id", settled.alias("comparison")).filter("comparison is not null")
    judged = usable_verdicts(t).groupBy("run_id", "question_id").agg(
        F.count_if(F.col("verdict") == "pass").alias("passes"), F.count_if(F.col("verdict") == "fail").alias("fails"))
    passes, fails = F.sum("passes"), F.sum("fails")
    return judged.join(grades, ["run_id", "question_id"]).groupBy("comparison").agg(
        F.count(F.lit(1)).alias("answers"), passes.alias("passes"), fails.alias("fails"),
        F.count_if((F.col("passes") > 0) & (F.col("fails") > 0)).alias("contradicted"),
        F.when(F.col("comparison") != "none", passes / (passes + fails)).alias("agreement"))


@job
def compare_agent_models(t, out_dir=None, publish=True):
    """Per model: how many answers pass, questions that pass in some of its runs only,
    and the errors, tool calls, tokens, cost and duration of its answers; written as
    table agent_models."""
    models = t.agent_answers.groupBy("run_id").agg(F.min("model").alias("model"))
    by_question = graded(t).join(models, "run_id").groupBy("model", "question_id").agg(
        F.count(F.lit(1)).alias("grades"), F.count_if("passed").alias("passes"))
    grades = by_question.groupBy("model").agg(
        F.max("grades").alias("runs"), F.sum("grades").alias("grades"), F.sum("passes").alias("passes"),
        F.count_if((F.col("passes") > 0) & (F.col("passes") < F.col("grades"))).alias("unstable_questions"))
    golden = t.golden_questions.select(F.col("id").alias("question_id")).distinct()
    records = answer_records(t.agent_answers).drop("model").join(golden, "question_id", "left_semi").join(models, "run_id")
    duration = lambda p: F.percentile("duration_ms", F.lit(p))
    efforts = records.groupBy(F.col("model").alias("_model")).agg(
        F.count(F.lit(1)).alias("answers"), F.count("error").alias("errors"),
        F.sum(F.when(F.col("tool_calls").isNotNull(), F.size("tool_calls"))).alias("tool_calls"),
        F.sum("tokens").alias("tokens"), F.sum("cost").alias("cost"),
        duration(0.5).alias("median_duration_ms"), duration(0.95).alias("p95_duration_ms"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    cost = F.coalesce("cost", F.lit(0.0))
    compared = grades.join(efforts, F.col("model").eqNullSafe(F.col("_model")), "left").select(
        "model", "runs", ratio(F.col("passes"), F.col("grades")).alias("pass_rate"), "unstable_questions",
        *map(count, ("answers", "errors", "tool_calls", "tokens")), cost.alias("cost"),
        F.try_divide(cost, F.col("passes")).alias("cost_per_pass"), "median_duration_ms", "p95_duration_ms")
    if not publish:
        return compared
    return publish_table(compared, "agent_models", out_dir or default_output_dir(t.spark, "grading", t.root))
