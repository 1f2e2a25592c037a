"""Customer matching against a request-by-request resolver in plain Python."""

from __future__ import annotations

import re

import pytest

from stowkpi.operators import matching
from stowkpi.plans import receivables, sales
from stowkpi.sources.tables import read_table

from .conftest import data_root


def requests_of(deals: DataFrame) -> DataFrame:
    """One request per deal, shaped by (deal_id div 7) mod 6 to exercise each tier:
    listing id, bare id from the order reference, e-mail, phone in another
    format, "Last, First" name, and a request that names nothing. (Deal ids
    share their parity, so the id itself mod 6 would reach only three shapes.)"""
    return deals.selectExpr(
        "deal_id AS request_id", "pmod(deal_id div 7, 6) AS shape", "listing_id", "order_ref", "email", "phone",
        "contact_name").selectExpr(
        "request_id",
        "CASE shape WHEN 0 THEN listing_id "
        "WHEN 1 THEN regexp_extract(coalesce(order_ref, ''), 'LST-([A-Za-z0-9]+)', 1) END AS listing_id",
        "CASE WHEN shape = 2 THEN upper(concat(' ', email, ' ')) END AS email",
        "CASE WHEN shape = 3 THEN regexp_replace(phone, '[^0-9]', ' ') END AS phone",
        "CASE WHEN shape IN (0, 4) AND contains(contact_name, ' ') THEN "
        "concat(substring_index(contact_name, ' ', -1), ', ', substring_index(contact_name, ' ', 1)) "
        "WHEN shape = 5 THEN 'zz' END AS name")


def reorder(name):
    if name is None:
        return None
    if "," in name:
        last, first = name.split(",", 1)[0], name.split(",", 1)[1]
        return f"{first.strip()} {last.strip()}".strip()
    return name.strip()


def variants(name):
    full = reorder(name)
    if full is None:
        return []
    words = full.split(" ")
    out = [v.strip().lower() for v in (full, words[-1], words[0])]
    return [v for v in out if len(v) >= 3]


def digits(text):
    d = re.sub("[^0-9]", "", text or "")
    return d or None


def bare(listing):
    if listing is None:
        return None
    return listing[4:] if listing.startswith("LST-") else listing


def email_key(e):
    return e.strip().lower() if e is not None and "@" in e else None


def resolve(req, deals):
    in_store = {d.deal_id: (d.stage or "").strip().lower() == "in store" for d in deals}

    def best(ids):
        return min(ids, key=lambda i: (not in_store[i], i))

    lk = re.sub("^LST-", "", (req.listing_id or "").strip().upper()) or None
    if lk is not None:
        hits = sorted(d.deal_id for d in deals if bare(d.listing_id) == lk)
        if hits:
            first = next(d for d in deals if d.deal_id == hits[0])
            tokens = {t for t in re.split("[ ,]+", (first.contact_name or "").lower()) if len(t) >= 3}
            mine = {t for t in (reorder(req.name) or "").lower().split(" ") if len(t) >= 3}
            return hits[0], "high", "listing_id", len(set(hits)), bool(tokens & mine)
        refs = sorted({d.deal_id for d in deals if lk in re.findall("LST-([A-Za-z0-9]+)", d.order_ref or "")})
        if refs:
            return (refs[0] if len(refs) == 1 else None), ("medium" if len(refs) == 1 else "ambiguous"), \
                "order_ref", len(refs), None
    ek = email_key(req.email)
    if ek is not None:
        hits = {d.deal_id for d in deals if email_key(d.email) == ek}
        if hits:
            return best(hits), "medium", "email", len(hits), None
    pk = digits(req.phone)
    if pk is not None:
        hits = sorted({d.deal_id for d in deals if digits(d.phone) == pk})
        if hits:
            return (hits[0] if len(hits) == 1 else None), ("medium" if len(hits) == 1 else "ambiguous"), \
                "phone", len(hits), None
    for v in variants(req.name):
        hits = {d.deal_id for d in deals if v in variants(d.contact_name)}
        if hits:
            return (best(hits) if len(hits) == 1 else None), ("low" if len(hits) == 1 else "ambiguous"), \
                "name", len(hits), None
    return None, "none", "none", 0, None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matching_equals_resolver(spark, folder):
    d = f"{data_root()}/{folder}"
    deals_df = read_table(spark, d, "deals")
    deals = deals_df.collect()
    stored, made = read_table(spark, d, "match_requests"), requests_of(deals_df)
    for requests, found in ((stored, sales.match_customers(spark, d)), (made, matching.match_customers(made, deals_df))):
        got = {r.request_id: (r.deal_id, r.confidence, r.method, r.candidates, r.name_agrees) for r in found.collect()}
        assert got == {r.request_id: resolve(r, deals) for r in requests.collect()}


def test_every_tier_is_exercised(spark, sf01):
    deals = read_table(spark, sf01, "deals")
    methods = {r.method for r in matching.match_customers(requests_of(deals), deals).collect()}
    assert methods == {"listing_id", "order_ref", "email", "phone", "name", "none"}


def test_name_lookup_equals_first_variant_rule(spark, sf01):
    deals = read_table(spark, sf01, "deals").collect()
    in_store = {x.deal_id: (x.stage or "").strip().lower() == "in store" for x in deals}
    expected = {}
    for r in read_table(spark, sf01, "match_requests").where("name IS NOT NULL").collect():
        for v in variants(r.name):
            hits = {x.deal_id for x in deals if v in variants(x.contact_name)}
            if hits:
                expected[r.request_id] = (min(hits, key=lambda i: (not in_store[i], i)), v, len(hits))
                break
    got = {r.request_id: (r.deal_id, r.variant, r.candidates) for r in sales.match_by_name(spark, sf01).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_are_those_that_a_union_of_keys_joins(spark, folder):
    d = f"{data_root()}/{folder}"
    root = {}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node
    owners = {}
    for place, (name, key) in enumerate((("deals", "deal_id"), ("leads", "lead_id"), ("match_requests", "request_id"))):
        for r in read_table(spark, d, name).collect():
            node = (place, r[key])
            root.setdefault(node, node)
            number = re.sub("[^0-9]", "", r.phone or "")
            keys = [number[-10:]] if len(number) >= 10 else []
            if name != "leads" and "@" in (r.email or ""):
                keys.append(r.email.strip(" ").lower())
            for own in keys:
                low, high = sorted((top(owners.setdefault(own, node)), top(node)))
                root[high] = low
    names = ("deal", "lead", "request")
    members = {}
    for node in root:
        members.setdefault(top(node), []).append(node[0])
    expected = {(names[node[0]], node[1]): (f"{names[top(node)[0]]}-{top(node)[1]}", *[members[top(node)].count(n) for n in range(3)]) for node in root}
    found = sales.customer_identities(spark, d).collect()
    assert {(r.source, r.record_id): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_approval_outcomes_equal_counting(spark, sf01):
    rows = read_table(spark, sf01, "approvals").collect()
    got = {(r.dimension, r.value): (r.invoices, r.approved, r.manual, r.rejected, r.approved_pct)
           for r in receivables.approval_outcomes(spark, sf01).collect()}

    def tally(own):
        counts = [sum(r.outcome == outcome for r in own) for outcome in ("approved", "manual", "rejected")]
        return len(own), *counts, int(counts[0] * 100 / len(own) + 0.5)
    expected = {("all", "all"): tally(rows)}
    expected |= {("month", month): tally([r for r in rows if r.month == month]) for month in {r.month for r in rows}}
    suppliers = {r.supplier.lower() for r in rows}
    expected |= {("supplier", name): tally([r for r in rows if r.supplier.lower() == name]) for name in suppliers}
    assert got == expected
