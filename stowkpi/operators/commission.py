"""Commission: per agent-month inputs, scheme multipliers, score, bonus,
quality-review penalties and the bonus summary.

The scheme is a frozen table of thresholds compiled into CASE ladders; no
row-by-row code is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.exprs import E, WIDE, ladder, pct
from ..functions.periods import month_of
from . import contact
from .common import map_roster

# Chat weight by a task's smallest first-response time in seconds (at most); slower or unknown 0.
CHAT_WEIGHTS = [(150, 1.0), (250, 0.9), (350, 0.8), (450, 0.65), (600, 0.5), (900, 0.3)]
# Multiplier ladders: first threshold met, else 0.
CSAT_STEPS = [(4.7, 1.2), (4.4, 1.1), (4.0, 0.8), (3.6, 0.7), (3.2, 0.65), (2.8, 0.5), (2.4, 0.4)]
RESOLUTION_STEPS = [(90, 1.2), (85, 1.1), (80, 0.8), (75, 0.7), (70, 0.65), (60, 0.5), (50, 0.4)]
AVAILABILITY_STEPS = [(80, 1.0), (77.5, 0.9), (75, 0.7), (72.5, 0.65), (70, 0.6)]
# Productivity matrix in percent: rows by weighted contacts per hour, columns by answer %.
MATRIX_WCPH = [3.5, 3.0, 2.5, 2.0, 1.5, 1.0]
MATRIX_ANSWER = [90, 87.5, 85, 82.5, 80, 77.5, 75]
MATRIX = [
    [140, 130, 120, 105, 95, 75, 55],
    [130, 120, 105, 95, 85, 75, 65],
    [120, 105, 95, 85, 75, 65, 55],
    [105, 95, 85, 75, 65, 55, 0],
    [95, 85, 75, 65, 55, 0, 0],
    [85, 75, 65, 55, 0, 0, 0],
]
MIN_RESPONSES = 10
BONUS_PER_POINT = 55          # 5,500 x score / 100
ACTIVE_STATES = ["available_s", "admin_s", "outbound_s", "ticketing_s", "live_chat_s"]
SHIFT_EXTRA_STATES = ["break_s", "lunch_s", "offline_s", "personal_s", "system_issue_s"]


def commission_inputs(tasks: DataFrame, events: DataFrame, roster: DataFrame) -> DataFrame:
    """Per UTC month and agent: inbound answer %, weighted contacts per hour,
    availability %, mean CSAT (3 dp) and resolution %, with sample sizes.

    Four grouped inputs (voice, chat, presence, surveys) are joined on
    (month, agent) with full outer joins, so an agent with any of them has a row.
    """
    mapped = map_roster(tasks.where("channel IN ('voice', 'whatsapp')"), roster)
    weight = (f"CASE " + " ".join(f"WHEN frt <= {s} THEN {w}" for s, w in CHAT_WEIGHTS) + " ELSE 0 END")
    voice = (mapped.where("channel = 'voice' AND task_type = 'Inbound'")
             .groupBy(E(f"{month_of('ts')} AS month"), "agent")
             .agg(E("sum(answered) AS in_answered"), E("sum(dialled) AS in_dialled")))
    chat_tasks = (mapped.where("channel = 'whatsapp' AND (task_type IS NULL OR NOT contains(task_type, 'outbound'))")
                  .groupBy("task_id", "agent").agg(E(f"{month_of('min(ts)')} AS month"),
                                                   E("min(first_response_s) AS frt")))
    chat = chat_tasks.groupBy("month", "agent").agg(E(f"sum({weight}) AS chat_weight"))
    days = contact.agent_activity_daily(events, roster)
    presence = days.groupBy(E("trunc(day, 'month') AS month"), "agent").agg(
        E(f"sum({' + '.join(ACTIVE_STATES)}) AS active_s"),
        E(f"sum({' + '.join(ACTIVE_STATES + SHIFT_EXTRA_STATES)}) AS shift_s"))
    surveys = contact.survey_scores_per_call(events, None, None)
    done = contact.completed_tasks(events, roster, None, None).selectExpr(
        f"{month_of('ts')} AS month", "agent", "call_key").distinct()
    csat = (done.join(surveys, "call_key", "left").groupBy("month", "agent")
            .agg(E("count(interaction) AS csat_n"), E("avg(interaction) AS csat_mean"),
                 E("count(resolution) AS resolution_n"), E("count_if(resolution >= 4) AS resolution_hit")))
    # Each part has one row per (month, agent); a union and one grouping on the
    # key combines them with a single shuffle instead of a chain of outer joins.
    parts = [voice, chat, presence, csat]
    measures = [c for p in parts for c in p.columns if c not in ("month", "agent")]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    joined = stacked.groupBy("month", "agent").agg(*[E(f"max({c}) AS {c}") for c in measures])
    return joined.selectExpr(
        "month", "agent",
        f"{pct('in_answered', 'in_dialled', None)} AS answer_pct",
        "CASE WHEN coalesce(shift_s, 0) = 0 THEN 0.0 ELSE "
        "CAST(coalesce(chat_weight, 0) + coalesce(in_answered, 0) AS double) / (CAST(shift_s AS double) / 3600) END AS wcph",
        "CASE WHEN coalesce(shift_s, 0) = 0 THEN 0.0 ELSE CAST(active_s AS double) * 100 / shift_s END AS availability_pct",
        "CASE WHEN coalesce(csat_n, 0) = 0 THEN NULL ELSE CAST(round(CAST(csat_mean AS decimal(38,6)), 3) AS double) END AS mean_csat",
        "CAST(coalesce(csat_n, 0) AS bigint) AS csat_n",
        f"{pct('resolution_hit', 'resolution_n', None)} AS resolution_pct",
        "CAST(coalesce(resolution_n, 0) AS bigint) AS resolution_n")


def _matrix_expr(wcph: str, answer: str) -> str:
    rows = []
    for i, w in enumerate(MATRIX_WCPH):
        cols = " ".join(f"WHEN {answer} >= {a} THEN {MATRIX[i][j]}" for j, a in enumerate(MATRIX_ANSWER))
        rows.append(f"WHEN {wcph} >= {w} THEN CASE {cols} ELSE 0 END")
    return f"CASE WHEN {answer} IS NULL OR {wcph} IS NULL THEN 0 {' '.join(rows)} ELSE 0 END"


def score_commission(inputs: DataFrame, csat_weight: float = 30, resolution_weight: float = 20) -> DataFrame:
    """Multipliers, productivity, quality, score and bonus per agent-month.

    Productivity is the greater of the matrix (in percent, / 100) and the
    availability multiplier. Quality is the weighted mean
    of the multipliers whose sample has at least 10 responses. Score =
    50 x quality + 50 x productivity, or 100 x productivity when neither
    qualifies; bonus = 55 x score. No bonus ceiling is applied.
    """
    m = inputs.selectExpr(
        "*",
        f"CAST({_matrix_expr('wcph', 'answer_pct')} AS double) / 100 AS matrix_mult",
        f"CASE WHEN mean_csat IS NULL THEN 0.0 ELSE {ladder('mean_csat', CSAT_STEPS)} END AS csat_mult",
        f"CASE WHEN resolution_pct IS NULL THEN 0.0 ELSE {ladder('resolution_pct', RESOLUTION_STEPS)} END AS resolution_mult",
        f"CASE WHEN availability_pct IS NULL THEN 0.0 ELSE {ladder('availability_pct', AVAILABILITY_STEPS)} END AS availability_mult",
        f"csat_n >= {MIN_RESPONSES} AS csat_ok", f"resolution_n >= {MIN_RESPONSES} AS resolution_ok")
    quality = (f"CASE WHEN csat_ok AND resolution_ok THEN "
               f"(csat_mult * {csat_weight} + resolution_mult * {resolution_weight}) / {csat_weight + resolution_weight} "
               f"WHEN csat_ok THEN csat_mult WHEN resolution_ok THEN resolution_mult END")
    scored = m.selectExpr(
        "*", "CAST(greatest(matrix_mult, availability_mult) AS double) AS productivity",
        "CASE WHEN matrix_mult >= availability_mult THEN 'matrix' ELSE 'availability' END AS productivity_source",
        f"CAST({quality} AS double) AS quality")
    return scored.selectExpr(
        "*", "CAST(CASE WHEN quality IS NULL THEN 100 * productivity "
             "ELSE 50 * quality + 50 * productivity END AS double) AS score").selectExpr(
        "*", f"score * {BONUS_PER_POINT} AS bonus")


def apply_qa_penalty(scores: DataFrame, issues: DataFrame) -> DataFrame:
    """Reduce bonuses by quality-review findings.

    Points = max(0, 10 - 0.5 minor - moderate - 2 serious); modifier % =
    max(-20, -(100 - 10 x points) / 2); final = bonus x (1 + modifier / 100).
    An agent-month without findings keeps its bonus.
    """
    per_month = issues.groupBy("month", "agent").agg(
        E("sum(coalesce(minor, 0)) AS minor"), E("sum(coalesce(moderate, 0)) AS moderate"),
        E("sum(coalesce(serious, 0)) AS serious"))
    j = scores.select("month", "agent", "bonus").join(per_month, ["month", "agent"], "left")
    points = "greatest(0, 10 - 0.5 * coalesce(minor, 0) - coalesce(moderate, 0) - 2 * coalesce(serious, 0))"
    return j.selectExpr("month", "agent", "bonus", "CAST(coalesce(minor, 0) AS int) AS minor",
                        "CAST(coalesce(moderate, 0) AS int) AS moderate", "CAST(coalesce(serious, 0) AS int) AS serious",
                        f"CAST({points} AS double) AS qa_points").selectExpr(
        "*", "CAST(greatest(-20, -(100 - 10 * qa_points) / 2) AS double) AS modifier_pct").selectExpr(
        "*", f"CAST(round(CAST(bonus AS {WIDE}) * (1 + CAST(modifier_pct AS {WIDE}) / 100), 2) AS double) AS final_bonus")


def commission_summary(scores: DataFrame, low: float = 3500, mid: tuple[float, float] = (4500, 6500),
                       high: float = 7000) -> DataFrame:
    """Bonus count, total, mean, minimum and maximum per agent and for 'All', with band counts.

    The bands leave gaps on purpose: under ``low``, ``mid`` inclusive, ``high`` or more.
    """
    agg = scores.rollup("agent").agg(
        E("count(1) AS months"), E("sum(bonus) AS total"), E("avg(bonus) AS mean"),
        E("min(bonus) AS min"), E("max(bonus) AS max"),
        E(f"count_if(bonus < {low}) AS low"), E(f"count_if(bonus BETWEEN {mid[0]} AND {mid[1]}) AS mid"),
        E(f"count_if(bonus >= {high}) AS high"), E("grouping(agent) AS g"))
    return agg.selectExpr(
        "CASE WHEN g = 1 THEN 'All' ELSE agent END AS agent", "CAST(months AS bigint) AS months",
        "CAST(round(CAST(total AS decimal(38,6)), 2) AS double) AS total",
        "CAST(round(CAST(mean AS decimal(38,6)), 2) AS double) AS mean",
        "CAST(min AS double) AS min", "CAST(max AS double) AS max",
        "CAST(low AS bigint) AS low", "CAST(mid AS bigint) AS mid", "CAST(high AS bigint) AS high",
        f"{pct('low', 'months', 1)} AS low_pct", f"{pct('mid', 'months', 1)} AS mid_pct",
        f"{pct('high', 'months', 1)} AS high_pct")
