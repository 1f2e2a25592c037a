"""Call transcripts: call facts, eligibility, keyword snippets, labelling,
per-call pitch roll-up, weekly mention rate and label batches.

Transcript lines repeat their call's facts; ``calls_of`` reduces them to one
row per call with a grouped aggregate. Neighbouring lines come from
``lag``/``lead`` over each call, before any filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, StructType

from ..functions.exprs import E, contains_any, pct, sql_list
from ..functions.periods import LONDON, d, local_wall, monday_of

ELIGIBLE_TEAMS = ["Sales", "Customer Care"]
# Phrases that mark a call as voicemail or transfer (any case, any speaker).
EXCLUDE_PHRASES = ["voicemail", "leave a message after the tone", "transferring you now"]
# Add-on keywords an agent may pitch (any case).
PITCH_KEYWORDS = ["protection", "insurance", "contents cover"]
TEAM_SECTIONS = {"Sales": "sales", "Customer Care": "care"}
LINE_TEXT = "lower(coalesce(text, ''))"

STARTED_AT = """coalesce(
  try_to_timestamp(call_started_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
  try_to_timestamp(call_started_at, 'yyyy-MM-dd HH:mm:ss'),
  try_to_timestamp(call_started_at, 'dd/MM/yyyy HH:mm'))"""


def calls_of(lines: DataFrame) -> DataFrame:
    """One row per call with its facts and its parsed start.

    Start text is ISO with Z, ISO with a space, or day-first
    ``dd/MM/yyyy HH:mm``, all UTC; anything else is NULL. The facts agree on
    every line that carries them, so ``max`` picks them and skips missing ones.
    """
    return lines.groupBy("call_id").agg(
        E("max(call_started_at) AS call_started_at"), E("max(call_status) AS call_status"),
        E("max(call_duration_s) AS call_duration_s"), E("max(agent) AS agent"),
        E("max(agent_email) AS agent_email"), E("max(team) AS team"),
        E("bool_or(text IS NOT NULL AND text <> '') AS has_text"),
        E(f"bool_or({contains_any(LINE_TEXT, EXCLUDE_PHRASES)}) AS has_excluded"),
    ).selectExpr("*", f"{STARTED_AT} AS started_at")


def parse_call_times(lines: DataFrame) -> DataFrame:
    """Per call: the start instant, its London wall time and its Monday week."""
    return calls_of(lines).selectExpr("call_id", "started_at", f"{local_wall('started_at', LONDON)} AS local_time",
                                      f"{monday_of('started_at')} AS week")


def eligible_calls(lines: DataFrame, teams: Sequence[str] = ELIGIBLE_TEAMS, min_duration_s: int = 120,
                   phrases: Sequence[str] = EXCLUDE_PHRASES) -> DataFrame:
    """Completed calls of ``min_duration_s`` or more by a named agent of a listed team,
    with at least one non-empty line and no voicemail or transfer phrase."""
    text = "lower(coalesce(text, ''))"
    calls = lines.groupBy("call_id").agg(
        E("max(call_started_at) AS call_started_at"), E("max(call_status) AS call_status"),
        E("max(call_duration_s) AS call_duration_s"), E("max(agent) AS agent"), E("max(team) AS team"),
        E("bool_or(text IS NOT NULL AND text <> '') AS has_text"),
        E(f"bool_or({contains_any(text, phrases)}) AS has_excluded"))
    return calls.where(
        f"lower(call_status) = 'completed' AND call_duration_s >= {min_duration_s} AND agent IS NOT NULL "
        f"AND trim(agent) <> '' AND team IN ({sql_list(teams)}) AND has_text AND NOT has_excluded"
    ).selectExpr("call_id", "agent", "team", f"{monday_of(STARTED_AT)} AS week", f"{STARTED_AT} AS started_at")


def keyword_context(lines: DataFrame, eligible: DataFrame, keywords: Sequence[str] = PITCH_KEYWORDS) -> DataFrame:
    """Lines where the call's agent, as organiser, says a keyword, with a snippet.

    Neighbours are the previous and next non-empty lines of the call in
    start order (ties by line number), found before the hits are filtered.
    Each part is marked ``[agent]`` or ``[customer]``.
    """
    spoken = (lines.join(eligible.select("call_id"), "call_id", "left_semi")
              .where("text IS NOT NULL AND text <> ''")
              .selectExpr("call_id", "line_id", "line_no", "starts_at", "is_organiser", "text",
                          "concat(CASE WHEN is_organiser THEN '[agent] ' ELSE '[customer] ' END, text) AS part"))
    w = "OVER (PARTITION BY call_id ORDER BY starts_at, line_no)"
    ctx = spoken.selectExpr("*", f"lag(part) {w} AS prev_part", f"lead(part) {w} AS next_part")
    hit = f"is_organiser AND {contains_any('lower(text)', [k.lower() for k in keywords])}"
    return ctx.where(hit).selectExpr(
        "call_id", "line_id", "starts_at", "concat_ws('\\n', prev_part, part, next_part) AS snippet", "text")


def default_labels(snippets: DataFrame) -> DataFrame:
    """The default labeller: every keyword hit is a pitch."""
    return snippets.selectExpr("*", "true AS is_pitch")


Classifier = Callable[[str], str]


def classify_snippets(snippets: DataFrame, make_classifier: Callable[[], Classifier] | None = None,
                      attempts: int = 3, rate_limited: type[Exception] | tuple = ()) -> DataFrame:
    """Label each candidate line as a pitch or not.

    Without a classifier every hit is a pitch. With one, ``make_classifier()``
    is called once per partition (one model per task) and its answer counts as
    a pitch when it starts with "y". Each snippet is tried ``attempts`` times;
    persistent rate limiting labels it false, any other persistent error
    fails the job.
    """
    if make_classifier is None:
        return default_labels(snippets)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_classifier()

        def label(snippet: str) -> bool:
            last: Exception | None = None
            for _ in range(attempts):
                try:
                    return str(model(snippet)).strip().lower().startswith("y")
                except Exception as err:
                    last = err
            if rate_limited and isinstance(last, rate_limited):
                return False
            raise last

        for pdf in batches:
            pdf = pdf.copy()
            pdf["is_pitch"] = [label(s) for s in pdf["snippet"]]
            yield pdf

    schema = StructType(snippets.schema.fields + [StructField("is_pitch", BooleanType())])
    return snippets.mapInPandas(run, schema)


def call_pitch_rollup(eligible: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per eligible call: candidate lines, pitch lines and whether any was a pitch."""
    per_call = labelled.groupBy("call_id").agg(E("count(1) AS candidates"), E("count_if(is_pitch) AS positives"))
    return eligible.select("call_id", "agent", "week").join(per_call, "call_id", "left").selectExpr(
        "call_id", "agent", "week", "CAST(coalesce(candidates, 0) AS bigint) AS candidates",
        "CAST(coalesce(positives, 0) AS bigint) AS positives", "coalesce(positives, 0) > 0 AS pitched")


def mention_rate_weekly(rollup: DataFrame, current_week: dt.date, weeks: int = 19) -> DataFrame:
    """Pitched over eligible calls per agent and Monday week, dense over the last
    ``weeks`` weeks up to the current one; NULL with no calls."""
    first = current_week - dt.timedelta(days=7 * (weeks - 1))
    scoped = rollup.where(f"week BETWEEN {d(first)} AND {d(current_week)}")
    agg = scoped.groupBy("week", "agent").agg(E("count(1) AS eligible"), E("count_if(pitched) AS pitched"))
    agents = scoped.select("agent").distinct()
    grid = agents.selectExpr("agent", f"explode(sequence({d(first)}, {d(current_week)}, interval 7 days)) AS week")
    return grid.join(agg, ["week", "agent"], "left").selectExpr(
        "week", "agent", "CAST(coalesce(eligible, 0) AS bigint) AS eligible",
        "CAST(coalesce(pitched, 0) AS bigint) AS pitched", f"{pct('pitched', 'eligible', 1)} AS mention_pct")


def modal_team(eligible: DataFrame, sections: dict[str, str] = TEAM_SECTIONS,
               excluded_agents: Sequence[str] = ()) -> DataFrame:
    """Each agent's team with most eligible calls (ties: first name), mapped to a section."""
    counts = eligible.groupBy("agent", "team").agg(E("count(1) AS n"))
    best = counts.groupBy("agent").agg(E("min_by(team, struct(-n, team)) AS team"))
    mapping = ", ".join(f"'{k}', '{v}'" for k, v in sections.items())
    out = best.selectExpr("agent", "team", f"map({mapping})[team] AS section").where("section IS NOT NULL")
    if excluded_agents:
        out = out.where(f"agent NOT IN ({sql_list(excluded_agents)})")
    return out


def export_label_batches(snippets: DataFrame, calls: DataFrame, size: int = 200) -> DataFrame:
    """Snippets grouped per call in time order; calls cut into numbered batches of ``size``.

    Calls are ordered by start (missing last), then id; batch = k // size + 1
    for the call's zero-based position k, numbered with a range-partitioned
    global rank.
    """
    from ..functions.ranking import global_positions

    per_call = snippets.groupBy("call_id").agg(E("array_sort(collect_list(struct(starts_at, line_id, snippet))) AS s"))
    with_start = per_call.join(calls.select("call_id", "started_at"), "call_id", "left")
    ranked = global_positions(with_start, [E("started_at").asc_nulls_last(), E("call_id")], "pos")
    return ranked.selectExpr("call_id", f"CAST(floor((pos - 1) / {size}) + 1 AS int) AS batch",
                             "transform(s, x -> x.snippet) AS snippets")


def unlabelled_lines(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Transcript lines with no stored label for (call, start offset)."""
    return lines.join(labels.select("call_id", "starts_at"), ["call_id", "starts_at"], "left_anti")
