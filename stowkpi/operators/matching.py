"""Customer matching: contact keys for deals and bulk resolution of customer
requests to deals, tier by tier, with equi-joins only.

Name tokens are skewed (common surnames), so the deal side is reduced to one
row per token, with its deal count and best deal, before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..functions.exprs import E, digits_only, sql_list

LISTING_PREFIX = "LST-"

REORDERED_NAME = ("trim(CASE WHEN contains({c}, ',') THEN concat(trim(substring_index({c}, ',', -1)), ' ', "
                  "trim(substring_index({c}, ',', 1))) ELSE {c} END)")


def name_keys(c: str) -> tuple[str, str, str]:
    """(reordered full name, first name, lower-cased name variants) expressions."""
    full = REORDERED_NAME.format(c=c)
    first = f"split({full}, ' ')[0]"
    last = f"element_at(split({full}, ' '), -1)"
    variants = (f"filter(transform(array({full}, {last}, {first}), v -> lower(trim(v))), "
                f"v -> v IS NOT NULL AND length(v) >= 3)")
    return full, first, variants


def normalise_contacts(deals: DataFrame, prefix: str = LISTING_PREFIX) -> DataFrame:
    """Matching keys per deal: digits-only phone, bare listing id, e-mail and name variants.

    "Last, First" names are reordered to "First Last"; variants are the full
    name, the last word and the first word, lower-cased, leaving out any under
    three characters.
    """
    full, first, variants = name_keys("contact_name")
    plen = len(prefix)
    return deals.selectExpr(
        "deal_id", f"{digits_only('phone')} AS phone_key",
        f"CASE WHEN startswith(listing_id, '{prefix}') THEN substr(listing_id, {plen + 1}) ELSE listing_id END AS listing_key",
        "CASE WHEN contains(email, '@') THEN lower(trim(email)) END AS email_key",
        f"CASE WHEN contact_name IS NULL THEN NULL ELSE nullif({first}, '') END AS first_name",
        f"coalesce({variants}, array()) AS name_variants")


def _deal_keys(deals: DataFrame, in_store: Sequence[str], prefix: str) -> DataFrame:
    keys = normalise_contacts(deals, prefix)
    flags = deals.selectExpr("deal_id", f"coalesce(lower(trim(stage)) IN ({sql_list(in_store)}), false) AS in_store",
                             "order_ref", "contact_name")
    return keys.join(flags, "deal_id")


def _per_key(keyed: DataFrame, key: str) -> DataFrame:
    """The deal side of one tier reduced to a row per key value.

    Candidate count, the preferred deal (in store first, then lowest id), the
    lowest deal and that deal's name tokens. Joining requests to this instead
    of to the deals themselves emits one row per request, however many deals
    share a hot key.
    """
    return (keyed.where(f"{key} IS NOT NULL").groupBy(key)
            .agg(E("count(DISTINCT deal_id) AS candidates"),
                 E("min_by(deal_id, struct(NOT in_store, deal_id)) AS best_deal"),
                 E("min_by(struct(deal_id, deal_tokens), deal_id) AS first")))


def match_customers(requests: DataFrame, deals: DataFrame, prefix: str = LISTING_PREFIX,
                    in_store: Sequence[str] = ("in store",)) -> DataFrame:
    """Resolve customer requests (request_id, listing_id, email, phone, name) to deals.

    The first tier with a hit decides:
    1. listing id with the prefix stripped: ``high``, noting whether a name
       token of 3+ characters agrees with the deal's contact;
    2. that id anywhere in the deal's free-text order reference: one hit
       ``medium``, more ``ambiguous``;
    3. e-mail containing ``@``: ``medium``, an in-store deal preferred;
    4. digits-only phone: one hit ``medium``, more ``ambiguous``;
    5. name variants in order: one hit ``low``, more ``ambiguous``;
    else ``none``. An ambiguous match names no deal; otherwise ties go to the
    lowest deal id.
    """
    dk = _deal_keys(deals, in_store, prefix).selectExpr(
        "*", "filter(split(lower(coalesce(contact_name, '')), '[ ,]+'), t -> length(t) >= 3) AS deal_tokens")
    full, _, variants = name_keys("name")
    req = requests.selectExpr(
        "request_id",
        # People write the id padded, in lower case or without its prefix.
        f"nullif(regexp_replace(upper(trim(listing_id)), '^{prefix}', ''), '') AS listing_key",
        "CASE WHEN contains(email, '@') THEN lower(trim(email)) END AS email_key",
        f"{digits_only('phone')} AS phone_key",
        f"coalesce({variants}, array()) AS name_variants",
        f"filter(split(lower({full}), ' '), t -> length(t) >= 3) AS name_tokens")
    refs = dk.selectExpr("deal_id", "in_store", "deal_tokens",
                         f"explode(array_distinct(regexp_extract_all(coalesce(order_ref, ''), "
                         f"'{prefix}([A-Za-z0-9]+)', 1))) AS ref_key")
    tiers = [
        (1, "listing_id", "listing_key", _per_key(dk, "listing_key"), "'high'", "first.deal_id",
         "coalesce(size(array_intersect(name_tokens, first.deal_tokens)) > 0, false)"),
        (2, "order_ref", "listing_key", _per_key(refs, "ref_key").withColumnRenamed("ref_key", "listing_key"),
         "CASE WHEN candidates = 1 THEN 'medium' ELSE 'ambiguous' END",
         "CASE WHEN candidates = 1 THEN first.deal_id END", "CAST(NULL AS boolean)"),
        (3, "email", "email_key", _per_key(dk, "email_key"), "'medium'", "best_deal", "CAST(NULL AS boolean)"),
        (4, "phone", "phone_key", _per_key(dk.where("phone_key <> ''"), "phone_key"),
         "CASE WHEN candidates = 1 THEN 'medium' ELSE 'ambiguous' END",
         "CASE WHEN candidates = 1 THEN first.deal_id END", "CAST(NULL AS boolean)"),
    ]
    decided = None
    for tier, method, key, per_key, confidence, deal, agrees in tiers:
        part = (req.where(f"{key} IS NOT NULL").join(per_key, key)
                .selectExpr("request_id", f"{tier} AS tier", f"'{method}' AS method", "candidates",
                            f"{agrees} AS name_agrees", f"{confidence} AS confidence", f"{deal} AS deal_id"))
        decided = part if decided is None else decided.unionByName(part)
    names = name_variant_hits(req, dk)
    decided = decided.unionByName(names.selectExpr(
        "request_id", "5 AS tier", "'name' AS method", "candidates", "CAST(NULL AS boolean) AS name_agrees",
        "CASE WHEN candidates = 1 THEN 'low' ELSE 'ambiguous' END AS confidence",
        "CASE WHEN candidates = 1 THEN best_deal END AS deal_id"))
    first = decided.groupBy("request_id").agg(
        E("min_by(struct(deal_id, confidence, method, candidates, name_agrees), tier) AS m"))
    return requests.select("request_id").join(first, "request_id", "left").selectExpr(
        "request_id", "m.deal_id AS deal_id", "coalesce(m.confidence, 'none') AS confidence",
        "coalesce(m.method, 'none') AS method", "CAST(coalesce(m.candidates, 0) AS bigint) AS candidates",
        "m.name_agrees AS name_agrees")


def name_variant_hits(req: DataFrame, deal_keys: DataFrame) -> DataFrame:
    """Per request, its first name variant (in order) that names any deal.

    The deal side is one row per variant (deal count, in-store-preferred deal,
    lowest deal), so a common name is a single row, not a hot key.
    """
    per_variant = (deal_keys.selectExpr("deal_id", "in_store", "explode(array_distinct(name_variants)) AS variant")
                   .groupBy("variant")
                   .agg(E("count(DISTINCT deal_id) AS candidates"),
                        E("min_by(deal_id, struct(NOT in_store, deal_id)) AS best_deal"),
                        E("min(deal_id) AS first_deal")))
    req_variants = req.selectExpr("request_id", "posexplode(name_variants) AS (pos, variant)")
    hits = req_variants.join(per_variant, "variant")
    return hits.groupBy("request_id").agg(E("min_by(struct(candidates, best_deal, first_deal, variant), pos) AS h")) \
        .selectExpr("request_id", "h.candidates AS candidates", "h.best_deal AS best_deal",
                    "h.first_deal AS first_deal", "h.variant AS variant")


def match_by_name(requests: DataFrame, deals: DataFrame, in_store: Sequence[str] = ("in store",)) -> DataFrame:
    """Name-only lookup: from the first variant with hits, an in-store deal, else the lowest id."""
    dk = _deal_keys(deals, in_store, LISTING_PREFIX)
    _, _, variants = name_keys("name")
    req = requests.selectExpr("request_id", f"coalesce({variants}, array()) AS name_variants")
    return name_variant_hits(req, dk).selectExpr("request_id", "best_deal AS deal_id", "variant", "candidates")


def supplier_deals(deals: DataFrame, suppliers: Sequence[str], active_only: bool = True,
                   active_stages: Sequence[str] = ("in store",)) -> DataFrame:
    """Deals held at the given suppliers (exact names), optionally only those in store."""
    cond = f"supplier IN ({sql_list(suppliers)})"
    if active_only:
        cond += f" AND lower(trim(stage)) IN ({sql_list(active_stages)})"
    return deals.where(cond)
