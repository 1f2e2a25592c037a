"""Ticket triage: judgements, stakes, planned actions, retagging, private notes,
theme and partner tags, owner assignment and feed merging.

Judgements normally come from a reviewing model, as a table of
(ticket_id, rag, lane, action, reason, note_draft). ``rule_judgements``
derives the same table from the rule score when no model is used.
Waiting tickets are dealt to the least-loaded member in runs, side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import E, contains_any, pct, q, sql_list
from ..functions.ranking import global_positions
from ..sinks.work import materialise

# Ordered theme rules: the first theme with a phrase in the subject, reason or last message wins.
THEME_RULES: list[tuple[str, list[str]]] = [
    ("harm", ["damaged", "broken", "missing"]),
    ("dispute", ["complaint", "legal", "solicitor", "chargeback"]),
    ("refund", ["refund", "cancel"]),
    ("billing", ["invoice", "payment", "direct debit"]),
    ("access", ["access", "lock"]),
    ("move", ["collection", "redelivery", "driver"]),
]
DEFAULT_THEME = "general"
# Partners, found by name in the subject or last message.
PARTNER_RULES: list[tuple[str, list[str]]] = [
    (name, [name.lower()]) for name in ("Boxwise", "Spacely", "Moovr", "Stowaway Hub", "Cratefleet", "Lofter")]
DIRECT_CUSTOMER = "direct"
# What a judgement's reason says is at stake, and its weight; the highest found wins, 1 when none.
STAKES_RULES: list[tuple[int, list[str]]] = [
    (10, ["chargeback", "ombudsman"]),             # others already decide over the money
    (8, ["stolen", "damage", "lost", "missing"]),  # the customer's belongings
    (5, ["overcharged", "refund", "complaint"]),   # money or goodwill to give back
    (3, ["cancel", "unhappy", "delay", "late"]),   # a customer who may leave
]
# Tickets that one task deals out to the roster at a time.
DEALT_AT_ONCE = 100_000
SEVERITY_TAGS = ["rag-red", "rag-amber", "rag-blue", "rag-green"]
LANE_TAGS = ["lane-log", "lane-reply", "lane-action"]
OPEN_STATUSES = (2, 3, 10, 11)
JUDGEMENT_COLUMNS = ("ticket_id", "rag", "lane", "action", "reason", "note_draft")


def first_rule(text: str, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> str:
    """CASE expression: the label of the first rule with a phrase contained in ``text``."""
    whens = " ".join(f"WHEN {contains_any(text, phrases)} THEN {q(label)}" for label, phrases in rules)
    return f"CASE {whens} ELSE {q(default)} END"


def tag_theme(tickets: DataFrame, rules: Sequence[tuple[str, Sequence[str]]] = THEME_RULES,
              default: str = DEFAULT_THEME) -> DataFrame:
    """First matching theme over lower-cased subject, reason and last message; an existing theme is kept."""
    text = "lower(concat_ws(' ', coalesce(subject, ''), coalesce(reason, ''), coalesce(last_msg, '')))"
    keep = "theme" if "theme" in tickets.columns else "CAST(NULL AS string)"
    return tickets.selectExpr(*[c for c in tickets.columns if c != "theme"],
                              f"coalesce({keep}, {first_rule(text, rules, default)}) AS theme")


def tag_partner(tickets: DataFrame, rules: Sequence[tuple[str, Sequence[str]]] = PARTNER_RULES,
                default: str = DIRECT_CUSTOMER) -> DataFrame:
    """First matching partner over subject and last message, else a direct customer; always recomputed."""
    text = "lower(concat_ws(' ', coalesce(subject, ''), coalesce(last_msg, '')))"
    return tickets.selectExpr(*[c for c in tickets.columns if c != "partner"],
                              f"{first_rule(text, rules, default)} AS partner")


def score_stakes(judgements: DataFrame, rules: Sequence[tuple[int, Sequence[str]]] = STAKES_RULES) -> DataFrame:
    """Stakes weight from keywords in the reason: the highest found, 1 when none."""
    text = "lower(coalesce(reason, ''))"
    parts = ", ".join(f"CASE WHEN {contains_any(text, kws)} THEN {w} END" for w, kws in rules)
    return judgements.selectExpr("*", f"CAST(coalesce(greatest({parts}), 1) AS int) AS stakes")


def rule_judgements(scored: DataFrame) -> DataFrame:
    """Judgements from the rule score alone: the rule severity, the ticket's lane tag,
    action ``tag``, and the rule reasons as the reason."""
    return scored.selectExpr(
        "ticket_id", "severity AS rag",
        "coalesce(substr(get(filter(coalesce(tags, array()), t -> startswith(t, 'lane-')), 0), 6), 'none') AS lane",
        "'tag' AS action", "array_join(reasons, '; ') AS reason", "CAST(NULL AS string) AS note_draft")


def judged_tickets(scored: DataFrame, judgements: DataFrame) -> DataFrame:
    """The newest judgement of each scored ticket; a ticket without one, or without a severity in it, follows the rule score."""
    given = latest_judgements(judgements).withColumnRenamed("severity", "rag").select(*[F.col(c).alias(f"given_{c}" if c != "ticket_id" else c) for c in JUDGEMENT_COLUMNS])
    return rule_judgements(scored).join(given, "ticket_id", "left").select(
        "ticket_id", *[F.coalesce(f"given_{c}", c).alias(c) for c in JUDGEMENT_COLUMNS[1:]])


def plan_ticket_actions(judgements: DataFrame, tickets: DataFrame, allow_close: bool = True,
                        degraded: bool = False, open_statuses: Sequence[int] = (2, 3, 10, 11)) -> DataFrame:
    """Turn judgements into per-ticket actions.

    Close when the action is ``close`` and the ticket is green or in the
    ``log`` lane; ``flag`` marks a bounce; tickets no longer open are skipped.
    Lane defaults to ``none``, action to ``tag``. Degraded mode neither
    closes nor writes notes.
    """
    status = tickets.selectExpr("ticket_id", f"status IN ({', '.join(map(str, open_statuses))}) AS still_open")
    j = judgements.join(status, "ticket_id", "left").selectExpr(
        "ticket_id", "coalesce(rag, 'amber') AS rag", "coalesce(lane, 'none') AS lane",
        "coalesce(action, 'tag') AS action", "reason", "note_draft", "coalesce(still_open, false) AS still_open")
    can_close = "true" if allow_close and not degraded else "false"
    return j.selectExpr(
        "*", "NOT still_open AS skip",
        f"still_open AND {can_close} AND action = 'close' AND (rag = 'green' OR lane = 'log') AS close",
        "still_open AND action = 'flag' AS flag",
        f"still_open AND NOT {str(degraded).lower()} AND (lane IN ('log', 'reply', 'action') OR rag IN ('red', 'amber')) AS note")


def retag_tickets(tickets: DataFrame, actions: DataFrame, assigned_tag: str | None = "bot-assigned") -> DataFrame:
    """New tag lists: old severity and lane tags removed; the new severity, the lane
    unless ``none`` and a bounce tag when flagged added; other tags kept;
    sorted and without repeats. With ``assigned`` set, the assignment tag is added."""
    j = tickets.select("ticket_id", "tags").join(actions, "ticket_id")
    assigned = f"CASE WHEN {'assigned' if 'assigned' in actions.columns else 'false'} THEN array({q(assigned_tag or '')}) ELSE array() END"
    return j.selectExpr(
        "ticket_id",
        "array_sort(array_distinct(concat("
        "filter(coalesce(tags, array()), t -> NOT startswith(t, 'rag-') AND NOT startswith(t, 'lane-')), "
        "array(concat('rag-', rag)), CASE WHEN lane <> 'none' THEN array(concat('lane-', lane)) ELSE array() END, "
        f"CASE WHEN flag THEN array('bounce') ELSE array() END, {assigned}))) AS tags")


def latest_judgements(judgements: DataFrame) -> DataFrame:
    """Each ticket's newest judgement, with severity, lane and action in lower case."""
    newest = judgements.groupBy("ticket_id").agg(
        E("max_by(struct(rag, lane, action, reason, note_draft), struct(judged_at, judgement_id)) AS j"))
    return newest.selectExpr("ticket_id", "lower(j.rag) AS severity", "coalesce(lower(j.lane), 'none') AS lane",
                             "coalesce(lower(j.action), 'tag') AS action", "j.reason", "j.note_draft")


def applied_judgements(judgements: DataFrame, tickets: DataFrame) -> DataFrame:
    """What a ticket's newest judgement does to it: closure, new tags and a private note.

    Only open tickets change. Green ones and those to be logged may be closed;
    ``flag`` marks a message to send again.
    """
    rows = tickets.select("ticket_id", "status", "tags").join(latest_judgements(judgements), "ticket_id").selectExpr(
        "*", f"coalesce(status IN ({', '.join(map(str, OPEN_STATUSES))}), false) AS is_open").selectExpr(
        "*", "coalesce(is_open AND action = 'close' AND (severity = 'green' OR lane = 'log'), false) AS closed")
    in_lane = "lane IN ('log', 'reply', 'action')"
    openings = " ".join(f"WHEN {q(lane)} THEN {q(NOTE_OPENINGS[lane])}" for lane in ("log", "reply", "action"))
    own = f"filter(coalesce(tags, array()), t -> t NOT IN ({sql_list(SEVERITY_TAGS + LANE_TAGS)}))"
    tags = (f"array_sort(array_distinct(array_compact(concat({own}, array(concat('rag-', severity), "
            f"CASE WHEN {in_lane} THEN concat('lane-', lane) END, CASE WHEN action = 'flag' THEN 'bounce-resend' END)))))")
    note = f"concat_ws('. ', CASE lane {openings} END, nullif({escape_html('reason')}, ''), nullif({escape_html('note_draft')}, ''))"
    return rows.selectExpr("ticket_id", "severity", "lane", "action", "closed", "closed OR NOT is_open AS resolved",
                           f"CASE WHEN is_open THEN {tags} ELSE tags END AS tags",
                           f"CASE WHEN is_open AND {in_lane} THEN {note} END AS note", "is_open")


def escape_html(c: str) -> str:
    return (f"replace(replace(replace(replace(coalesce({c}, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;')")


# How a note opens, by lane and else by severity. Its reason and drafted text follow.
NOTE_OPENINGS = {"log": "For the record", "reply": "Needs a reply", "action": "Needs work", "red": "Look at this first",
                 "amber": "Look at this soon"}


def compose_notes(actions: DataFrame, openings: dict[str, str] = NOTE_OPENINGS) -> DataFrame:
    """Private note text per ticket: an opening by its lane, else its severity, then the
    reason and the drafted text. Empty parts are left out; both are HTML-escaped."""
    opening = " ".join([f"WHEN {column} = '{key}' THEN {q(openings[key])}" for column, keys in (
        ("lane", ("log", "reply", "action")), ("rag", ("red", "amber"))) for key in keys if key in openings])
    part = "CASE WHEN trim({0}) <> '' THEN concat('{1}: ', {2}) END"
    parts = ", ".join([part.format("reason", "Reason", escape_html("reason")),
                       part.format("note_draft", "Draft", escape_html("note_draft"))])
    return actions.where("note").selectExpr(
        "ticket_id", f"CASE {opening} END AS opening", f"array_compact(array({parts})) AS parts").where("opening IS NOT NULL") \
        .selectExpr("ticket_id", "array_join(concat(array(opening), parts), '. ') AS note")


def escalations(judged: DataFrame, min_stakes: int = 8, k: int = 12) -> DataFrame:
    """Reds with stakes of ``min_stakes`` or more, highest first: the top ``k`` and how many remain."""
    reds = judged.where(f"rag = 'red' AND stakes >= {min_stakes}")
    total = reds.agg(E("count(1)")).scalar()
    top = reds.select("ticket_id", "stakes", "reason", "created_at").orderBy(
        E("stakes").desc(), E("created_at"), E("ticket_id")).limit(k)
    return top.withColumn("_total", total).selectExpr(
        "ticket_id", "stakes", "reason", f"greatest(_total - {k}, 0) AS remaining")


def assign_round_robin(judged: DataFrame, roster: DataFrame, cap: int | None = 20) -> DataFrame:
    """Deal tickets to the roster in turn.

    Capped: the top ``cap`` x roster-size reds by stakes, then age; tickets
    already owned by a person stay theirs and count towards their cap; the
    rest go round the roster in order, skipping agents who are full. Uncapped: every
    ticket by severity (red, amber, blue, green), stakes and age, dealt in
    turn. Slots (agent, k) are ordered by (k, roster position) and joined to
    the ticket rank, so the deal is one equi-join. ``judged`` needs
    ticket_id, rag, stakes, created_at and responder.
    """
    agents = roster.select("agent", "position").groupBy("agent").agg(E("min(position) AS position"))
    if cap is None:
        n_agents = agents.agg(E("count(1)")).scalar()
        order = [E("array_position(array('red', 'amber', 'blue', 'green'), rag)"), E("stakes").desc(),
                 E("created_at"), E("ticket_id")]
        ranked = global_positions(judged.where("responder IS NULL").select("ticket_id", "rag", "stakes", "created_at"), order, "rank")
        seats = agents.selectExpr("agent", "CAST(row_number() OVER (ORDER BY position, agent) - 1 AS int) AS seat")
        return ranked.withColumn("_n", n_agents).selectExpr("ticket_id", "pmod(rank - 1, _n) AS seat").join(
            seats, "seat").select("ticket_id", "agent")
    roster_size = agents.count()
    pool = judged.where("rag = 'red'").orderBy(E("stakes").desc(), E("created_at"), E("ticket_id")).limit(cap * roster_size)
    # Tickets someone already owns stay theirs; those owned by roster agents count
    # towards the agents' caps.
    held = pool.where("responder IS NOT NULL")
    load = (held.join(agents.selectExpr("agent AS responder"), "responder", "left_semi")
            .groupBy(E("responder AS agent")).agg(E("count(1) AS load")))
    waiting = pool.where("responder IS NULL").selectExpr(
        "ticket_id", "row_number() OVER (ORDER BY stakes DESC, created_at, ticket_id) AS rank")
    slots = (agents.join(load, "agent", "left")
             .selectExpr("agent", "position", f"explode(sequence(0, {cap} - coalesce(load, 0) - 1)) AS k")
             .where(f"{cap} - coalesce(load, 0) > 0")
             .selectExpr("agent", "row_number() OVER (ORDER BY k, position, agent) AS rank"))
    dealt = waiting.join(slots, "rank").select("ticket_id", "agent")
    return held.selectExpr("ticket_id", "responder AS agent").unionByName(dealt)


def _filled(loads: list[int], tickets: int) -> list[int]:
    """Loads after ``tickets`` more, each to the lowest load; of equal ones, the first."""
    low, high = min(loads), min(loads) + tickets
    while low < high:  # the highest level up to which the tickets fill all loads
        level = (low + high + 1) // 2
        low, high = (level, high) if sum(max(0, level - load) for load in loads) <= tickets else (low, level - 1)
    left = tickets - sum(max(0, low - load) for load in loads)
    filled = []
    for load in loads:
        more = load <= low and left > 0
        left -= more
        filled.append(max(load, low) + more)
    return filled


def deal_in_turn(queues: Sequence[str], members: dict[str, list[int]], loads: dict[str, list[int]], total: list[int]) -> list[int]:
    """The member for each ticket, given the queues of tickets in the order they are dealt.

    ``members`` lists a queue's members, best position first; ``loads`` has their
    tickets in that queue, ``total`` those in all. Both rise with every ticket.
    """
    loads, total = {queue: list(own) for queue, own in loads.items()}, list(total)
    dealt = []
    for queue in queues:
        own, staff = loads[queue], members[queue]
        place = min(range(len(staff)), key=lambda at: (own[at], total[staff[at]], staff[at]))
        own[place] += 1
        total[staff[place]] += 1
        dealt.append(staff[place])
    return dealt


def _dealer(starts: dict[int, tuple[dict[str, list[int]], list[int]]], members: dict[str, list[int]],
            names: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that deals out one run of tickets, from that run's loads."""
    def deal(tickets: pd.DataFrame) -> pd.DataFrame:
        tickets = tickets.sort_values("place")
        found = deal_in_turn(tickets["queue"].tolist(), members, *starts[tickets["run"].iat[0]])
        return tickets[["run", "ticket_id", "queue"]].assign(agent=[names[at] for at in found])
    return deal


def assign_least_loaded(feed: DataFrame, roster: DataFrame, as_of_sql: str, run_length: int = DEALT_AT_ONCE) -> DataFrame:
    """Give each unowned open ticket to the queue member with the fewest tickets in
    that queue, then the fewest overall, then the lowest roster position, then by name.

    Tickets of all queues are taken in one order: red, amber, green, then longest
    idle, then id. Each raises its member's loads before the next is taken. A queue
    with no members is served by the whole roster.

    That order is cut into runs of ``run_length`` tickets, which are dealt side by
    side. How many tickets of each queue came before a run is known; who got the
    last of them, up to one each, is guessed at first. Runs whose guess turns out
    wrong are dealt again from where the run before them ended, until all agree.
    Only the staff's loads per queue and run reach the driver.
    """
    spark = feed.sparkSession
    waiting = feed.where("responder IS NULL AND queue IS NOT NULL").selectExpr(
        "ticket_id", "queue", "array_position(array('red', 'amber', 'green'), severity) AS sev",
        f"unix_micros({as_of_sql}) - unix_micros(updated_at) AS idle")
    placed = global_positions(waiting, [E("sev"), E("idle").desc(), E("ticket_id")], "place") \
        .selectExpr("ticket_id", "queue", "place", f"(place - 1) div {run_length} AS run")
    staff = roster.selectExpr("agent", "position", "explode_outer(queues) AS queue").groupBy("agent").agg(
        E("min(position) AS position"), E("collect_set(queue) AS queues")).orderBy("position", "agent").collect()
    names = [row.agent for row in staff]
    open_now = {(row.responder, row.queue): row.n for row in feed.join(roster.selectExpr("agent AS responder").distinct(), "responder")
                .groupBy("responder", "queue").agg(E("count(1) AS n")).collect()}
    counts: dict[int, dict[str, int]] = {}
    for row in placed.groupBy("run", "queue").count().collect():
        counts.setdefault(row.run, {})[row.queue] = row["count"]
    runs = sorted(counts)
    if not names or not runs:
        return waiting.limit(0).selectExpr("ticket_id", "queue", "CAST(NULL AS string) AS agent")
    queues = sorted({queue for own in counts.values() for queue in own})
    members = {queue: [at for at, row in enumerate(staff) if queue in row.queues] or list(range(len(staff))) for queue in queues}

    def with_total(loads: dict[str, list[int]]) -> tuple[dict[str, list[int]], list[int]]:
        total = [sum(n for (agent, _), n in open_now.items() if agent == name) for name in names]
        for queue, own in loads.items():
            for at, load in zip(members[queue], own):
                total[at] += load - open_now.get((names[at], queue), 0)
        return loads, total

    loads = {queue: [open_now.get((names[at], queue), 0) for at in own] for queue, own in members.items()}
    starts = {}
    for run in runs:
        starts[run] = loads
        loads = {queue: _filled(own, counts[run].get(queue, 0)) for queue, own in loads.items()}

    ends: dict[int, dict[str, list[int]]] = {}
    dealt: list[tuple[set[int], DataFrame]] = []
    again = set(runs)
    while again:
        deal = _dealer({run: with_total(starts[run]) for run in again}, members, names)
        result = materialise(placed.where(F.col("run").isin(*again)).groupBy("run").applyInPandas(
            deal, "run bigint, ticket_id bigint, queue string, agent string"), "assignments")
        dealt = [(kept - again, frame) for kept, frame in dealt] + [(again, result)]
        got = {(row.run, row.queue, row.agent): row["count"] for row in result.groupBy("run", "queue", "agent").count().collect()} if len(runs) > 1 else {}
        for run in again:
            ends[run] = {queue: [load + got.get((run, queue, names[at]), 0) for at, load in zip(members[queue], own)]
                         for queue, own in starts[run].items()}
        again = {run for before, run in zip(runs, runs[1:]) if starts[run] != ends[before]}
        starts |= {run: ends[before] for before, run in zip(runs, runs[1:]) if run in again}
    frames = [frame.where(F.col("run").isin(*kept)) for kept, frame in dealt if kept]
    return reduce(DataFrame.unionByName, frames).select("ticket_id", "queue", "agent")


def audit_assignments(plan: DataFrame, tickets: DataFrame, roster: DataFrame,
                      open_statuses: Sequence[int] = (2, 3, 10, 11)) -> DataFrame:
    """Planned tickets still open and unowned, and queues with no roster member."""
    still = tickets.where(f"status IN ({', '.join(map(str, open_statuses))}) AND responder IS NULL").select("ticket_id")
    unowned = plan.join(still, "ticket_id", "left_semi").selectExpr(
        "'still_unowned' AS issue", "ticket_id", "queue", "agent")
    members = roster.selectExpr("explode(coalesce(queues, array())) AS queue").distinct()
    empty = (tickets.where("queue IS NOT NULL").select("queue").distinct().join(members, "queue", "left_anti")
             .selectExpr("'queue_without_member' AS issue", "CAST(NULL AS bigint) AS ticket_id", "queue",
                         "CAST(NULL AS string) AS agent"))
    return unowned.unionByName(empty)


def merge_feed(feed: DataFrame, delta: DataFrame, assignments: DataFrame | None = None,
               replace: bool = False, owned_marker: str = "owned", still_open: DataFrame | None = None) -> DataFrame:
    """Union the feed and this run's rows by ticket id, the new row replacing the old.

    With ``replace`` only the new rows are kept. ``still_open`` (ticket_id) drops
    earlier rows of tickets that have been closed since. The owner is this run's
    assignment, else a marker for tickets kept from the old feed that were
    already owned, else the row's own.
    """
    if still_open is not None:
        feed = feed.join(still_open.select("ticket_id"), "ticket_id", "left_semi")
    kept = delta if replace else feed.join(delta.select("ticket_id"), "ticket_id", "left_anti").unionByName(
        delta, allowMissingColumns=True)
    if assignments is None:
        return kept
    a = assignments.selectExpr("ticket_id", "agent AS _assigned")
    old = feed.select("ticket_id").join(delta.select("ticket_id"), "ticket_id", "left_anti").selectExpr(
        "ticket_id", "true AS _kept")
    return kept.join(a, "ticket_id", "left").join(old, "ticket_id", "left").selectExpr(
        *[c for c in kept.columns if c != "owner"],
        f"coalesce(_assigned, CASE WHEN _kept AND owner IS NOT NULL AND owner <> 'Unassigned' THEN {q(owned_marker)} END, owner) AS owner")


def backlog_by_theme(feed: DataFrame, judgements: DataFrame, last: DataFrame) -> DataFrame:
    """Open tickets by theme and by partner, with their share and severity mix.

    ``last`` holds (ticket_id, text) of the latest messages.
    """
    rows = (feed.select("ticket_id", "subject", "severity")
            .join(latest_judgements(judgements).select("ticket_id", "reason"), "ticket_id", "left")
            .join(last.selectExpr("ticket_id", "text AS last_msg"), "ticket_id", "left"))
    counts = tag_partner(tag_theme(rows)).selectExpr(
        "severity", "inline(array(struct('theme' AS dimension, theme AS value), struct('partner' AS dimension, partner AS value)))") \
        .groupBy("dimension", "value").agg(E("count(1) AS open"), *[E(f"count_if(severity = '{s}') AS {s}") for s in ("red", "amber", "green")])
    return counts.selectExpr("*", "sum(open) OVER (PARTITION BY dimension) AS whole").selectExpr(
        "dimension", "value", "open", f"CAST({pct('open', 'whole', 0)} AS int) AS pct", "red", "amber", "green")
