"""Call-grading runs: eligible calls, add-on keyword snippets, labels, the per-call
roll-up and the weekly mention rate, from a transcript extract folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators import transcripts as tc
from ..session import new_work_path
from ..sinks.documents import nest, write_report_json
from ..sinks.tables import read_kpi_table, upsert_table, write_table
from ..sources.tables import read_table
from .calendar import CURRENT_WEEK


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transcript_lines")


def parse_call_times(spark, tables_dir) -> DataFrame:
    return tc.parse_call_times(_lines(spark, tables_dir))


def eligible_calls(spark, tables_dir) -> DataFrame:
    return tc.eligible_calls(_lines(spark, tables_dir)).select("call_id", "agent", "team", "week")


def keyword_context(spark, tables_dir) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return tc.keyword_context(lines, tc.eligible_calls(lines)).select("call_id", "line_id", "starts_at", "snippet")


def call_pitch_rollup(spark, tables_dir) -> DataFrame:
    lines = _lines(spark, tables_dir)
    eligible = tc.eligible_calls(lines)
    labelled = tc.default_labels(tc.keyword_context(lines, eligible))
    return tc.call_pitch_rollup(eligible, labelled)


def mention_rate_weekly(spark, tables_dir, current_week: dt.date = CURRENT_WEEK) -> DataFrame:
    return tc.mention_rate_weekly(call_pitch_rollup(spark, tables_dir), current_week)


def modal_team(spark, tables_dir) -> DataFrame:
    return tc.modal_team(tc.eligible_calls(_lines(spark, tables_dir)))


def export_label_batches(spark, tables_dir, size: int = 200) -> DataFrame:
    lines = _lines(spark, tables_dir)
    snippets = tc.keyword_context(lines, tc.eligible_calls(lines))
    batches = tc.export_label_batches(snippets, tc.parse_call_times(lines), size)
    path = new_work_path(spark, "label-batches")
    write_label_batches(batches, path)
    return spark.read.schema(batches.schema).json(path).select(*batches.columns)


def write_label_batches(batches: DataFrame, path: str) -> None:
    """One folder per batch number, each holding its calls' snippets as JSON lines."""
    batches.repartition("batch").write.mode("overwrite").partitionBy("batch").json(path)


def classify_snippets(spark, tables_dir, make_classifier: Callable[[], tc.Classifier] | None = None,
                      attempts: int = 3, rate_limited: type[Exception] | tuple = ()) -> DataFrame:
    lines = _lines(spark, tables_dir)
    snippets = tc.keyword_context(lines, tc.eligible_calls(lines))
    return tc.classify_snippets(snippets, make_classifier, attempts, rate_limited).select(
        "call_id", "line_id", "starts_at", "snippet", "is_pitch")


def unlabelled_lines(spark, tables_dir) -> DataFrame:
    """Lines of eligible calls that the default labeller has not labelled yet.

    The stored labels are those of the keyword hits; every other line of an
    eligible call is still unlabelled.
    """
    lines = _lines(spark, tables_dir)
    eligible = tc.eligible_calls(lines)
    labels = tc.default_labels(tc.keyword_context(lines, eligible)).select("call_id", "starts_at")
    scoped = lines.join(eligible.select("call_id"), "call_id", "left_semi")
    return tc.unlabelled_lines(scoped, labels).select("line_id", "call_id", "starts_at", "speaker", "text")


def run_call_grading(spark: SparkSession, lines: DataFrame, root: str, current_week: dt.date,
                     make_classifier: Callable[[], tc.Classifier] | None = None) -> DataFrame:
    """The weekly call-grading job.

    Parse call starts, select eligible calls, find keyword snippets, label
    them (every hit is a pitch unless a classifier is given), upsert the labels
    by call and line offset so a rerun replaces rather than adds, roll them up
    per call and write the report document by section and agent. Returns the
    weekly mention rate.
    """
    eligible = tc.eligible_calls(lines).persist()
    try:
        snippets = tc.keyword_context(lines, eligible)
        labelled = tc.classify_snippets(snippets, make_classifier).select(
            "call_id", "starts_at", "line_id", "is_pitch")
        labels_path = f"{root}/labels"
        upsert_table(spark, labels_path, labelled, ["call_id", "starts_at"])
        stored = read_kpi_table(spark, labels_path, labelled.schema)
        scoped = stored.join(eligible.select("call_id"), "call_id", "left_semi")
        rollup = tc.call_pitch_rollup(eligible, scoped)
        rate = tc.mention_rate_weekly(rollup, current_week)
        write_table(rate, f"{root}/mention_rate")
        sections = tc.modal_team(eligible)
        per_agent = rate.join(sections, "agent")
        agents = nest(per_agent.drop("team"), ["section", "agent"], ["week"], "weeks")
        write_report_json({"sections": nest(agents, ["section"], ["agent"], "agents")}, f"{root}/report")
    finally:
        eligible.unpersist()
    return read_kpi_table(spark, f"{root}/mention_rate", rate.schema)


def call_grading_weekly(spark, tables_dir, current_week: dt.date = CURRENT_WEEK) -> DataFrame:
    """Run the weekly job into a fresh folder and return its mention-rate table."""
    return run_call_grading(spark, _lines(spark, tables_dir), new_work_path(spark, "call-grading"), current_week)


def mention_rate_recent(spark, tables_dir, weeks: int = 8, current_week: dt.date = CURRENT_WEEK) -> DataFrame:
    """The mention-rate report cut to its latest ``weeks`` weeks, as the call-grading
    page shows it."""
    from ..operators.reports import last_n_periods

    return last_n_periods(mention_rate_weekly(spark, tables_dir, current_week), "week", weeks)
