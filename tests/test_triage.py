"""Triage operators against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt

from stowkpi.operators import triage as tr
from stowkpi.operators.boards import board_cells, surplus_values
from stowkpi.plans import helpdesk

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_capped_round_robin_deals_in_turn(spark, sf01):
    from stowkpi.sources.tables import read_table

    cap = 2
    judged = helpdesk._judged(spark, sf01, AS_OF)
    roster = read_table(spark, sf01, "roster")
    got = {r.ticket_id: r.agent for r in tr.assign_round_robin(judged, roster, cap).collect()}

    agents = {}
    for r in roster.collect():
        agents[r.agent] = min(agents.get(r.agent, r.position), r.position)
    order = sorted(agents, key=lambda a: (agents[a], a))
    reds = sorted((r for r in judged.collect() if r.rag == "red"),
                  key=lambda r: (-r.stakes, r.created_at, r.ticket_id))[:cap * len(agents)]
    expected, load = {}, {a: 0 for a in order}
    for r in reds:
        if r.responder is not None:
            expected[r.ticket_id] = r.responder
            if r.responder in load:
                load[r.responder] += 1
    pointer = 0
    for r in reds:
        if r.ticket_id in expected:
            continue
        for _ in range(len(order)):
            a = order[pointer % len(order)]
            pointer += 1
            if load[a] < cap:
                expected[r.ticket_id] = a
                load[a] += 1
                break
    assert got == expected


def test_retagging_keeps_other_tags(spark):
    tickets = spark.createDataFrame(  # made up for the test
        [(1, ["rag-red", "lane-log", "vip", "vip"]), (2, None), (3, ["b", "a", "rag-green"])],
        "ticket_id bigint, tags array<string>")
    actions = spark.createDataFrame(
        [(1, "amber", "none", False), (2, "red", "reply", True), (3, "green", "action", False)],
        "ticket_id bigint, rag string, lane string, flag boolean")
    got = {r.ticket_id: r.tags for r in tr.retag_tickets(tickets, actions).collect()}
    assert got == {1: ["rag-amber", "vip"], 2: ["bounce", "lane-reply", "rag-red"],
                   3: ["a", "b", "lane-action", "rag-green"]}


def test_stakes_take_the_highest_weight(spark):
    judged = spark.createDataFrame(  # made up for the test
        [(1, "damage, now a Chargeback and a late refund"), (2, "Item reported missing"),
         (3, "asks for a quote"), (4, None), (5, "COMPLAINT about a delay")],
        "ticket_id bigint, reason string")
    got = {r.ticket_id: r.stakes for r in tr.score_stakes(judged).collect()}
    assert got == {1: 10, 2: 8, 3: 1, 4: 1, 5: 5}


def test_actions_close_note_and_bounce(spark):
    judgements = spark.createDataFrame(  # made up for the test
        [(1, "green", "none", "close", "done", None), (2, "amber", "log", "close", "fyi", None),
         (3, "amber", "reply", "close", "asks", None), (4, "red", None, "flag", "wrong team", None),
         (5, None, None, None, None, None), (6, "green", "none", "close", "gone", None)],
        "ticket_id bigint, rag string, lane string, action string, reason string, note_draft string")
    tickets = spark.createDataFrame([(1, 2), (2, 3), (3, 10), (4, 11), (5, 2), (6, 4)], "ticket_id bigint, status bigint")
    got = {r.ticket_id: (r.close, r.flag, r.note, r.skip) for r in tr.plan_ticket_actions(judgements, tickets).collect()}
    assert got == {1: (True, False, False, False), 2: (True, False, True, False), 3: (False, False, True, False),
                   4: (False, True, True, False), 5: (False, False, True, False), 6: (False, False, False, True)}
    degraded = {r.ticket_id: (r.close, r.note) for r in
                tr.plan_ticket_actions(judgements, tickets, degraded=True).collect()}
    assert all(v == (False, False) for v in degraded.values())


def test_notes_escape_html_and_drop_empty_parts(spark):
    actions = spark.createDataFrame(  # made up for the test
        [(1, "red", "none", "Refund <now> & \"quick\"", None, True), (2, "amber", "reply", None, None, True),
         (3, "green", "none", "x", None, False), (4, "green", "log", "paid", "Thanks & bye", True)],
        "ticket_id bigint, rag string, lane string, reason string, note_draft string, note boolean")
    got = {r.ticket_id: r.note for r in tr.compose_notes(actions).collect()}
    assert got[1] == "Look at this first. Reason: Refund &lt;now&gt; &amp; &quot;quick&quot;"
    assert got[2] == "Needs a reply"
    assert got[4] == "For the record. Reason: paid. Draft: Thanks &amp; bye"
    assert 3 not in got


def test_first_theme_wins_and_existing_theme_stays(spark):
    rows = spark.createDataFrame(  # made up for the test
        [(1, "Cancel: sofa damaged", None, None, None), (2, "hello", "please cancel", None, None),
         (3, "hello", None, None, "Kept theme"), (4, None, None, None, None)],
        "ticket_id bigint, subject string, reason string, last_msg string, theme string")
    got = {r.ticket_id: r.theme for r in tr.tag_theme(rows).collect()}
    assert got == {1: "harm", 2: "refund", 3: "Kept theme", 4: tr.DEFAULT_THEME}


def test_newest_judgement_decides_and_resolved_tickets_keep_their_tags(spark):
    at = [dt.datetime(2026, 1, day) for day in (1, 2)]
    judgements = spark.createDataFrame(  # made up for the test
        [(1, 1, at[0], "red", "none", "tag", None, None), (2, 1, at[1], "GREEN", "Log", "close", "a < b", "bye"),
         (3, 2, at[0], None, None, "flag", None, None), (4, 3, at[0], "red", "reply", "close", "x", None),
         (5, 9, at[0], "red", "reply", "close", "x", None)],
        "judgement_id bigint, ticket_id bigint, judged_at timestamp, rag string, lane string, action string, reason string, note_draft string")
    tickets = spark.createDataFrame([(1, 2, ["rag-red", "vip", "vip"]), (2, 3, None), (3, 5, ["rag-blue"])],
                                    "ticket_id bigint, status bigint, tags array<string>")
    got = {r.ticket_id: r for r in tr.applied_judgements(judgements, tickets).collect()}
    assert {k: (r.closed, r.resolved, r.tags) for k, r in got.items()} == {
        1: (True, True, ["lane-log", "rag-green", "vip"]), 2: (False, False, ["bounce-resend"]), 3: (False, True, ["rag-blue"])}
    assert got[1].note == "For the record. a &lt; b. bye" and got[2].note is None and got[3].note is None


def test_values_beyond_the_last_week_are_set_aside(spark):
    boards = spark.createDataFrame(  # made up for the test
        [(1, "s", [dt.date(2026, 1, 5)], [("a", "m", ["£1,200.5", "7"]), ("a", "m", None)]), (2, "s", None, [("a", "m", ["3"])])],
        "board_id bigint, site string, weeks array<date>, metrics array<struct<section:string,metric:string,values:array<string>>>")
    assert [(r.entry, r.cell, float(r.value or 0)) for r in board_cells(boards).orderBy("entry").collect()] == [(1, "£1,200.5", 1200.5), (2, None, 0)]
    assert {tuple(r) for r in surplus_values(boards).collect()} == {(1, 1, 2, "7"), (2, 1, 1, "3")}


def test_newest_judgement_counts_and_rules_fill_its_gaps(spark):
    # Made-up tickets and judgements.
    scored = spark.createDataFrame([(1, "red", ["lane-log"], ["old"]), (2, "green", None, ["quiet"])],
                                   "ticket_id bigint, severity string, tags array<string>, reasons array<string>")
    judgements = spark.createDataFrame(
        [(1, 1, dt.datetime(2026, 6, 1), "green", "none", "close", "done", None),
         (2, 1, dt.datetime(2026, 6, 9), "amber", None, "tag", "Lost box", "draft"),
         (3, 9, dt.datetime(2026, 6, 9), "red", "reply", "tag", "gone", None)],
        "judgement_id bigint, ticket_id bigint, judged_at timestamp, rag string, lane string, action string, reason string, note_draft string")
    got = {r.ticket_id: (r.rag, r.lane, r.action, r.reason) for r in tr.judged_tickets(scored, judgements).collect()}
    assert got == {1: ("amber", "none", "tag", "Lost box"), 2: ("green", "none", "tag", "quiet")}


def test_escalations_are_reds_with_high_stakes(spark):
    judged = spark.createDataFrame(
        [(n, "red" if n % 3 else "amber", 5 + n % 6, dt.datetime(2026, 6, 1 + n % 5), f"r{n}") for n in range(60)],
        "ticket_id bigint, rag string, stakes int, created_at timestamp, reason string")
    high = sorted((-r.stakes, r.created_at, r.ticket_id) for r in judged.collect() if r.rag == "red" and r.stakes >= 8)
    got = [(r.ticket_id, r.remaining) for r in tr.escalations(judged, k=7).collect()]
    assert sorted(got) == sorted((ticket, len(high) - 7) for *_, ticket in high[:7])


def test_audit_lists_open_unowned_assignments(spark, sf001):
    tickets = helpdesk._t(spark, sf001, "tickets")
    plan = helpdesk.assign_least_loaded(spark, sf001)
    waiting = {r.ticket_id for r in tickets.where("status IN (2, 3, 10, 11) AND responder IS NULL").collect()}
    planned = {r.ticket_id for r in plan.where("agent IS NOT NULL").collect()}
    rows = helpdesk.audit_assignments(spark, sf001).collect()
    assert {r.ticket_id for r in rows if r.ticket_id is not None} == planned & waiting
