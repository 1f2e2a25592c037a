"""Least-loaded assignment against a one-ticket-at-a-time simulation."""

from __future__ import annotations

import datetime as dt

import pytest

from stowkpi.functions.periods import ts
from stowkpi.operators import helpdesk as hd
from stowkpi.operators import triage as tr
from stowkpi.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def simulate(feed_rows, roster_rows):
    """Deal the unowned tickets of all queues one at a time, in one order, to the queue's least-loaded member."""
    agents = {}
    for r in roster_rows:
        agents[r.agent] = min(agents.get(r.agent, r.position), r.position)
    members = {}
    for r in roster_rows:
        for q in set(r.queues or []):
            members.setdefault(q, set()).add(r.agent)
    qload, tload = {}, {}
    for r in feed_rows:
        if r.responder is not None and r.responder in agents:
            qload[(r.responder, r.queue)] = qload.get((r.responder, r.queue), 0) + 1
            tload[r.responder] = tload.get(r.responder, 0) + 1
    sev = {"red": 0, "amber": 1, "green": 2}
    waiting = [r for r in feed_rows if r.responder is None and r.queue is not None]
    out = {}
    for r in sorted(waiting, key=lambda x: (sev[x.severity], -x.idle, x.ticket_id)):
        best = min(members.get(r.queue) or agents, key=lambda a: (qload.get((a, r.queue), 0), tload.get(a, 0), agents[a], a))
        out[r.ticket_id] = (r.queue, best)
        qload[(best, r.queue)] = qload.get((best, r.queue), 0) + 1
        tload[best] = tload.get(best, 0) + 1
    return out


@pytest.mark.parametrize("run_length", [tr.DEALT_AT_ONCE, 23])
def test_least_loaded_matches_simulation(spark, sf01, run_length):
    tickets = read_table(spark, sf01, "tickets")
    roster = read_table(spark, sf01, "roster")
    feed = hd.dashboard_feed(hd.score_tickets(tickets, AS_OF), AS_OF)
    got = {r.ticket_id: (r.queue, r.agent) for r in tr.assign_least_loaded(feed, roster, ts(AS_OF), run_length).collect()}
    rows = feed.selectExpr("ticket_id", "queue", "responder", "severity",
                           f"unix_micros({ts(AS_OF)}) - unix_micros(updated_at) AS idle").collect()
    assert got == simulate(rows, roster.collect())
