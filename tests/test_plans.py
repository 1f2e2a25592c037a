"""Physical-plan properties that must hold at any scale."""

from __future__ import annotations

import pytest

from stowkpi.plans import contact, helpdesk, receivables, revenue, sales, transcripts

QUERIES = {
    "collection_curve": receivables.collection_curve, "customer_risk_tiers": receivables.customer_risk_tiers,
    "revenue_monthly": revenue.revenue_monthly, "fees_monthly": revenue.fees_monthly,
    "sales_leaderboard": sales.sales_leaderboard, "attribute_calls": sales.attribute_calls,
    "dial_performance": sales.dial_performance, "lead_conversion": sales.lead_conversion,
    "commission_inputs": contact.commission_inputs, "csat_weekly": contact.csat_weekly,
    "chat_engagement": contact.chat_engagement, "clean_message_html": helpdesk.clean_message_html,
    "ticket_thread": helpdesk.ticket_thread, "assign_least_loaded": helpdesk.assign_least_loaded,
    "ticket_kpis_daily": helpdesk.ticket_kpis_daily, "keyword_context": transcripts.keyword_context,
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_pairs(spark, sf001, name):
    plan = plan_of(QUERIES[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_receivables_scan_skips_line_items(spark, sf001):
    plan = plan_of(receivables.collection_curve(spark, sf001))
    assert "line_items" not in plan


def test_roster_is_joined_by_keys_and_built_once(spark, sf001):
    from stowkpi.operators.common import map_roster
    from stowkpi.sources.tables import read_table

    mapped = map_roster(read_table(spark, sf001, "contact_tasks"), read_table(spark, sf001, "roster"))
    mapped.collect()
    plan = plan_of(mapped).split("== Initial Plan ==")[0]
    joins = [line for line in plan.split("\n") if "Join" in line]
    assert len(joins) == 4 and all("BroadcastHashJoin" in line for line in joins)
    assert plan.count("ReusedExchange") >= 3 and plan.count("contact_tasks") == 1


def test_thread_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(helpdesk.ticket_thread(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("report", [revenue.fees_monthly, revenue.promo_cost_monthly, revenue.addon_monthly])
def test_line_items_stay_in_the_scan(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert any("line_items" in step and "Relation" in step for step in plan)
    assert not any("line_items" in step for step in plan if "Aggregate" in step or "Join" in step)
