"""Customers behind the records of several systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..functions.exprs import E
from ..sinks.work import materialise
from .leads import caller_key

SOURCES = ("deal", "lead", "request")


def customer_identities(deals: DataFrame, leads: DataFrame, requests: DataFrame) -> DataFrame:
    """Link deals, leads and requests that share a phone number or an e-mail, directly or through others.

    Phone numbers count by their last 10 digits, e-mails trimmed and in lower case.
    Every record is linked to the first record of each of its keys, so a number
    that very many share makes one link for each, not one for each pair. A record
    without keys is a customer of its own.

    Returns a row per record: source, record_id, customer_id (that of the
    customer's first record: deals, then leads, then requests, then by id), and how
    many deals, leads and requests the customer has.
    """
    email = "CASE WHEN contains(email, '@') THEN concat('e:', lower(trim(email))) END"
    phone = f"concat('p:', {caller_key('phone')})"

    def side(frame: DataFrame, place: int, key: str, keys: str) -> DataFrame:
        return frame.selectExpr(f"named_struct('source', {place}, 'id', {key}) AS node", f"array({keys}) AS keys")
    records = materialise(side(deals, 0, "deal_id", f"{phone}, {email}").unionByName(side(leads, 1, "lead_id", phone))
                          .unionByName(side(requests, 2, "request_id", f"{phone}, {email}")), "identities")
    keyed = records.select("node", F.explode("keys").alias("key")).where("key IS NOT NULL")
    links = keyed.join(keyed.groupBy("key").agg(F.min("node").alias("other")), "key").select("node", "other")
    owned = records.select("node").join(connected_components(links), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("customer"))
    sizes = owned.groupBy("customer").agg(*[E(f"count_if(node.source = {place}) AS {name}s") for place, name in enumerate(SOURCES)])
    name = F.array(*map(F.lit, SOURCES))
    return owned.join(sizes, "customer").select(
        F.get(name, F.col("node.source")).alias("source"), F.col("node.id").alias("record_id"),
        F.concat_ws("-", F.get(name, F.col("customer.source")), F.col("customer.id")).alias("customer_id"), "deals", "leads", "requests")
