"""Helpdesk: rule scoring of open tickets, the dashboard feed, SLA fields,
backlog reports, conversation text and daily ticket KPIs.

Instants are compared with a fixed ``as_of`` instant, never the clock. Exact
rank picks (p90, median) come from ``functions.ranking``; global orderings
from ``global_positions``, so no report funnels all tickets through one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import E, contains_any, hours_between, hours_between_rounded, pct, sql_array
from ..functions.periods import d, ts
from ..functions.ranking import global_positions, median_rank, p90_rank, pick_by_rank

OPEN_STATUSES = [2, 3, 10, 11]
RESOLVED_STATUSES = [4, 5]
# Subject keywords that raise a ticket's score, in reporting order.
URGENT_KEYWORDS = ["complaint", "refund", "cancel", "legal", "solicitor", "ombudsman", "chargeback", "dispute",
                   "urgent", "asap", "today", "tomorrow", "missing", "lost", "stolen", "damage", "damaged",
                   "not happy", "furious", "angry"]
# Subject phrases that say a matter is finished.
DONE_PHRASES = ["cancel", "confirm", "closed", "close ", "thank", "received", "noted", "no longer", "resolved", "sorted"]
COMPLAINTS_QUEUE = "Complaints"
SEVERITY_ORDER = ["red", "amber", "green"]


def is_open(statuses: Sequence[int] = OPEN_STATUSES) -> str:
    return f"status IN ({', '.join(str(s) for s in statuses)})"


def score_tickets(tickets: DataFrame, as_of: dt.datetime, keywords: Sequence[str] = URGENT_KEYWORDS,
                  complaints_queue: str = COMPLAINTS_QUEUE, open_statuses: Sequence[int] = OPEN_STATUSES) -> DataFrame:
    """Rule score, severity and reasons of each open ticket.

    Points: resolution deadline passed 3, else due within 4 h 2; first-reply
    deadline passed 2; priority 4 gives 3 and 3 gives 2; open over 72 h 1;
    idle over 48 h 1; an urgent subject keyword 2; the complaints queue 1.
    Ages are hours rounded to 1 dp. Red from 4 points, amber from 2.
    """
    now = ts(as_of)
    age = hours_between_rounded("created_at", now, 1)
    idle = hours_between_rounded("updated_at", now, 1)
    hits = f"filter({sql_array(keywords)}, k -> contains(lower(coalesce(subject, '')), k))"
    points = [
        f"CASE WHEN due_by < {now} THEN 3 WHEN due_by IS NOT NULL AND due_by < {now} + INTERVAL 4 HOURS THEN 2 ELSE 0 END",
        f"CASE WHEN fr_due_by < {now} THEN 2 ELSE 0 END",
        "CASE priority WHEN 4 THEN 3 WHEN 3 THEN 2 ELSE 0 END",
        f"CASE WHEN {age} > 72 THEN 1 ELSE 0 END",
        f"CASE WHEN {idle} > 48 THEN 1 ELSE 0 END",
        "CASE WHEN size(_hits) > 0 THEN 2 ELSE 0 END",
        f"CASE WHEN queue = '{complaints_queue}' THEN 1 ELSE 0 END",
    ]
    reasons = (f"filter(array("
               f"CASE WHEN due_by < {now} THEN 'resolution deadline passed' "
               f"WHEN due_by IS NOT NULL AND due_by < {now} + INTERVAL 4 HOURS THEN 'resolution due within 4h' END, "
               f"CASE WHEN fr_due_by < {now} THEN 'first-reply deadline passed' END, "
               f"CASE priority WHEN 4 THEN 'urgent priority' WHEN 3 THEN 'high priority' END, "
               f"CASE WHEN {age} > 72 THEN concat('open ', CAST(floor({age}) AS string), 'h') END, "
               f"CASE WHEN {idle} > 48 THEN concat('idle ', CAST(floor({idle}) AS string), 'h') END, "
               f"CASE WHEN size(_hits) > 0 THEN concat('keywords: ', array_join(slice(_hits, 1, 3), ',')) END, "
               f"CASE WHEN queue = '{complaints_queue}' THEN 'complaints queue' END), r -> r IS NOT NULL)")
    scored = (tickets.where(is_open(open_statuses)).withColumn("_hits", E(hits))
              .selectExpr("*", f"CAST({' + '.join(points)} AS int) AS score", f"{reasons} AS reasons",
                          f"{age} AS age_h", f"{idle} AS idle_h"))
    return scored.selectExpr(
        "*", "CASE WHEN score >= 4 THEN 'red' WHEN score >= 2 THEN 'amber' ELSE 'green' END AS severity",
        "slice(_hits, 1, 3) AS keywords").drop("_hits")


def enrich_sla(tickets: DataFrame) -> DataFrame:
    """Hours to first response and to resolution (2 dp), responded and breach flags."""
    return tickets.selectExpr(
        "*", f"{hours_between_rounded('created_at', 'first_responded_at', 2)} AS frt_h",
        f"{hours_between_rounded('created_at', 'resolved_at', 2)} AS res_h",
        "first_responded_at IS NOT NULL AS responded",
        "coalesce(fr_escalated, false) AS fr_breach", "coalesce(escalated, false) AS res_breach")


def lane_of(tags: str = "tags") -> str:
    """The first tag beginning 'lane-' without its prefix, else 'none'."""
    return f"coalesce(substr(get(filter(coalesce({tags}, array()), t -> startswith(t, 'lane-')), 0), 6), 'none')"


def dashboard_feed(scored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open scored tickets as the dashboard feed: owner (Unassigned when none),
    wait in hours since creation, lane from the tags and the SLA fields."""
    now = ts(as_of)
    return enrich_sla(scored).selectExpr(
        "*", "coalesce(responder, 'Unassigned') AS owner", f"{hours_between('created_at', now)} AS wait_h",
        f"{lane_of()} AS lane", "array_contains(coalesce(tags, array()), 'rag-blue') AS is_blue")


def backlog_snapshot(feed: DataFrame, day: dt.date) -> DataFrame:
    """One dated row: open tickets by severity and a map of open counts per owner."""
    counts = feed.agg(E("count(1) AS open"), E("count_if(severity = 'red') AS red"),
                      E("count_if(severity = 'amber') AS amber"), E("count_if(severity = 'green') AS green"))
    owners = feed.groupBy("owner").agg(E("count(1) AS n")).agg(
        E("map_from_entries(array_sort(collect_list(struct(owner, n)))) AS by_owner"))
    return counts.withColumn("by_owner", owners.scalar()).selectExpr(
        f"{d(day)} AS snapshot_date", "open", "red", "amber", "green",
        "coalesce(by_owner, CAST(map() AS map<string,bigint>)) AS by_owner")


def backlog_ageing(feed: DataFrame) -> DataFrame:
    """Open tickets per severity and overall by wait band, with the oldest in whole days."""
    bands = [E("count_if(wait_h < 24) AS under_24"), E("count_if(wait_h >= 24 AND wait_h < 72) AS under_72"),
             E("count_if(wait_h >= 72 AND wait_h < 168) AS under_168"), E("count_if(wait_h >= 168) AS over_168"),
             E("count(1) AS total"), E("CAST(floor(max(wait_h) / 24) AS int) AS oldest_days"),
             E("grouping(severity) AS g")]
    agg = feed.rollup("severity").agg(*bands).selectExpr(
        "CASE WHEN g = 1 THEN 'all' ELSE severity END AS severity", "under_24", "under_72", "under_168",
        "over_168", "total", "oldest_days")
    spine = feed.sparkSession.range(1).selectExpr(f"explode({sql_array(SEVERITY_ORDER + ['all'])}) AS severity")
    return spine.join(agg, "severity", "left").selectExpr(
        "severity", *[f"CAST(coalesce({c}, 0) AS bigint) AS {c}" for c in ("under_24", "under_72", "under_168", "over_168", "total")],
        "oldest_days")


def backlog_by_owner(feed: DataFrame, stale_h: float = 168) -> DataFrame:
    """Open tickets per owner and overall: share, severity mix, longest and mean
    wait, stale tickets; ordered by volume with Unassigned and then 'all' last."""
    agg = feed.rollup("owner").agg(
        E("count(1) AS open"), E("count_if(severity = 'red') AS red"), E("count_if(severity = 'amber') AS amber"),
        E("count_if(severity = 'green') AS green"), E("max(wait_h) AS _max"), E("avg(wait_h) AS _mean"),
        E(f"count_if(wait_h >= {stale_h}) AS stale"), E("grouping(owner) AS g"))
    total = feed.agg(E("count(1)")).scalar()
    out = agg.withColumn("_all", total).selectExpr(
        "CASE WHEN g = 1 THEN 'all' ELSE owner END AS owner", "open", f"{pct('open', '_all', 1)} AS share_pct",
        "red", "amber", "green", "CAST(round(CAST(_max AS decimal(38,6)), 1) AS double) AS max_wait_h",
        "CAST(round(CAST(_mean AS decimal(38,6)), 1) AS double) AS mean_wait_h", "stale", "g")
    return out.selectExpr(
        "owner", "open", "share_pct", "red", "amber", "green", "max_wait_h", "mean_wait_h", "stale",
        "CAST(row_number() OVER (ORDER BY g, owner = 'Unassigned', open DESC, owner) AS int) AS position")


def backlog_breakdown(feed: DataFrame, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Open tickets counted per value of each dimension, with whole percents.

    Default dimensions: the queue (NULL as 'None') and the lane tag.
    """
    dims = dimensions or {"queue": "coalesce(queue, 'None')", "lane": "lane"}
    pairs = ", ".join(f"named_struct('dimension', '{k}', 'value', {v})" for k, v in dims.items())
    total = feed.agg(E("count(1)")).scalar()
    agg = (feed.selectExpr(f"inline(array({pairs}))").groupBy("dimension", "value")
           .agg(E("count(1) AS count")))
    return agg.withColumn("_open", total).selectExpr(
        "dimension", "value", "count", "CAST(round(CAST(count AS decimal(38,6)) * 100 / _open, 0) AS int) AS pct")


def first_response_sla(feed: DataFrame, unassigned: str = "Unassigned") -> DataFrame:
    """Per named owner and overall: responded, awaiting, breached, answered within
    a day, and mean and median hours to first response (rank floor(n / 2))."""
    rows = feed.selectExpr("explode(array('all', CASE WHEN owner <> '{0}' THEN owner END)) AS grp".format(unassigned),
                           "responded", "fr_breach", "frt_h").where("grp IS NOT NULL")
    agg = rows.groupBy("grp").agg(
        E("count_if(responded) AS responded"), E("count_if(NOT responded) AS awaiting"),
        E("count_if(fr_breach) AS breached"), E("count_if(frt_h <= 24) AS within_24h"),
        E("avg(frt_h) AS _mean"))
    median = pick_by_rank(rows, ["grp"], "frt_h", median_rank, "median_frt_h")
    return agg.join(median, "grp", "left").selectExpr(
        "grp AS owner", "responded", "awaiting", "breached", "within_24h",
        "CAST(round(CAST(_mean AS decimal(38,6)), 1) AS double) AS mean_frt_h", "median_frt_h")


def worklist(feed: DataFrame, view: str = "default", owner: str | None = None) -> DataFrame:
    """Open tickets to work, in order red, blue, amber, green, then longest wait.

    Views: ``default`` (red or blue-tagged), ``red``/``amber``/``green``/``blue``,
    ``owner`` (one owner's tickets) and ``flagged`` (with a bounce tag).
    """
    eff = "CASE WHEN is_blue THEN 'blue' ELSE severity END"
    conds = {"default": "severity = 'red' OR is_blue", "blue": "is_blue",
             "flagged": "array_contains(coalesce(tags, array()), 'bounce')",
             "owner": f"owner = '{owner}'"}
    cond = conds.get(view, f"{eff} = '{view}'")
    rows = feed.where(cond).selectExpr("ticket_id", f"{eff} AS severity", "wait_h",
                                       f"array_position(array('red', 'blue', 'amber', 'green'), {eff}) AS _rank")
    ranked = global_positions(rows, [E("_rank"), E("wait_h").desc(), E("ticket_id")])
    return ranked.select("ticket_id", "severity", "wait_h", E("CAST(position AS int) AS position"))


def last_message(tickets: DataFrame, messages: DataFrame, inbound_only: bool = False, limit: int = 600) -> DataFrame:
    """Latest public message per ticket (by time, then sequence): direction, text and time.

    A ticket with none gets its description as a customer message. The
    latest message is a grouped ``max_by``, reduced on the map side.
    """
    cond = "NOT private AND ts IS NOT NULL" + (" AND incoming = true" if inbound_only else "")
    latest = (messages.where(cond).groupBy("ticket_id")
              .agg(E("max_by(struct(incoming, body_text, ts), struct(ts, seq)) AS m")))
    return tickets.select("ticket_id", "description").join(latest, "ticket_id", "left").selectExpr(
        "ticket_id",
        "CASE WHEN m IS NULL OR m.incoming = true THEN 'customer' ELSE 'us' END AS direction",
        f"CASE WHEN m IS NULL THEN substr(coalesce(description, ''), 1, {limit}) "
        f"ELSE substr(coalesce(m.body_text, ''), 1, {limit}) END AS text",
        "m.ts AS ts")


def ticket_thread(tickets: DataFrame, messages: DataFrame, max_parts: int = 25, part_chars: int = 1500,
                  max_chars: int = 6000) -> DataFrame:
    """Readable thread per ticket: description, then public messages in (time, seq)
    order (missing times last), each marked customer or us; the last
    ``max_parts`` parts, each cut to ``part_chars``, the whole to ``max_chars``.

    Only the last parts of each ticket are kept before collecting: the
    ``row_number`` filter becomes a per-partition group limit ahead of the
    shuffle, so a ticket with a huge conversation moves only its tail.
    """
    parts = messages.where("NOT private AND body_text IS NOT NULL AND body_text <> ''").selectExpr(
        "ticket_id", "CASE WHEN incoming = true THEN 'customer' ELSE 'us' END AS dir", "body_text AS text",
        "ts", "ts IS NULL AS ts_missing", "seq", "1 AS kind")
    desc = tickets.where("description IS NOT NULL AND description <> ''").selectExpr(
        "ticket_id", "'customer' AS dir", "description AS text", "CAST(NULL AS timestamp) AS ts",
        "false AS ts_missing", "CAST(-1 AS int) AS seq", "0 AS kind")
    allp = parts.unionByName(desc)
    order = "kind DESC, ts_missing DESC, ts DESC, seq DESC"
    tail = allp.selectExpr("*", f"row_number() OVER (PARTITION BY ticket_id ORDER BY {order}) AS rn").where(
        f"rn <= {max_parts}")
    threads = tail.groupBy("ticket_id").agg(E(
        "array_sort(collect_list(struct(rn, dir, text, ts, kind)), (a, b) -> CASE WHEN a.rn > b.rn THEN -1 "
        "WHEN a.rn < b.rn THEN 1 ELSE 0 END) AS p"))
    return tickets.select("ticket_id").join(threads, "ticket_id", "left").selectExpr(
        "ticket_id",
        f"substr(coalesce(array_join(transform(p, x -> concat('[', x.dir, '] ', substr(x.text, 1, {part_chars}))), "
        f"'\\n---\\n'), ''), 1, {max_chars}) AS thread",
        "coalesce(element_at(p, -1).dir, 'customer') AS last_dir",
        "CASE WHEN element_at(p, -1).kind = 1 THEN element_at(p, -1).ts END AS last_ts")


# Named entities decoded in message bodies, with their characters.
NAMED_ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "nbsp": "\u00a0", "amp": "&"}
_ENTITY = f"&(?:#[0-9]{{1,8}}|#[xX][0-9a-fA-F]{{1,8}}|{'|'.join(NAMED_ENTITIES)});"


def _code_point(part: str, code: str) -> str:
    """The character of a code point, or the entity text when it names none."""
    return (f"CASE WHEN {code} <= 1114111 AND NOT {code} BETWEEN 55296 AND 57343 "
            f"THEN decode(unhex(lpad(hex({code}), 8, '0')), 'UTF-32') ELSE {part} END")


def decode_entities(c: str) -> str:
    """Decode numeric (decimal and hex) and the common named HTML entities, built-ins only.

    The text is split around entities, each piece that is one is replaced by its
    character, and the pieces are joined back. So every entity is decoded once,
    and what it yields is never read as part of another. Text without ``&``
    skips the split.
    """
    dec = _code_point("p", "CAST(substr(p, 3, length(p) - 3) AS bigint)")
    hexa = _code_point("p", "CAST(conv(substr(p, 4, length(p) - 4), 16, 10) AS bigint)")
    named = " ".join(f"WHEN p = '&{name};' THEN '{char}'" for name, char in NAMED_ENTITIES.items())
    piece = f"CASE WHEN NOT p RLIKE '^{_ENTITY}$' THEN p {named} WHEN p RLIKE '^&#[xX]' THEN {hexa} ELSE {dec} END"
    return (f"CASE WHEN contains({c}, '&') THEN array_join(transform(split({c}, '(?={_ENTITY})|(?<={_ENTITY})'), "
            f"p -> {piece}), '') ELSE {c} END")


def clean_message_html(messages: DataFrame, limit: int = 550) -> DataFrame:
    """Plain-text excerpt of each HTML body: tags become spaces, entities are
    decoded, white space (non-breaking too) collapses, and text over ``limit``
    code points is cut with an ellipsis. All of it runs as built-in expressions."""
    stripped = messages.where("body_html IS NOT NULL").selectExpr(
        "message_id", "regexp_replace(body_html, '<[^>]*>', ' ') AS t")
    decoded = stripped.selectExpr("message_id", f"{decode_entities('t')} AS t")
    text = "trim(regexp_replace(t, '[\\\\s\\\\u00a0]+', ' '))"
    return decoded.selectExpr("message_id", f"{text} AS text").selectExpr(
        "message_id", f"CASE WHEN char_length(text) <= {limit} THEN text ELSE concat(substr(text, 1, {limit}), '…') END AS excerpt")


def _day_bounds(day: dt.date) -> tuple[str, str]:
    return f"CAST({d(day)} AS timestamp)", f"CAST({d(day + dt.timedelta(days=1))} AS timestamp)"


def resolved_on(day: dt.date, window_days: int = 14) -> str:
    lo, hi = _day_bounds(day)
    return (f"status IN ({', '.join(str(s) for s in RESOLVED_STATUSES)}) AND updated_at >= {lo} AND updated_at < {hi} "
            f"AND created_at >= {hi} - INTERVAL {window_days} DAYS AND created_at < {hi}")


def ticket_kpis_daily(tickets: DataFrame, day: dt.date, open_statuses: Sequence[int] = OPEN_STATUSES) -> DataFrame:
    """Daily helpdesk KPIs overall, by queue and by agent (responder).

    Each ticket is exploded into its three groups, so one grouped pass covers
    all of them. Unknown SLA flags are left out of the rates; a rate with no
    known flag is NULL. The p90 resolve time is an exact rank pick.
    """
    lo, hi = _day_bounds(day)
    flagged = tickets.selectExpr(
        "*", f"created_at >= {lo} AND created_at < {hi} AS is_created", f"{resolved_on(day)} AS is_resolved",
        f"{is_open(open_statuses)} AND created_at < {hi} AS is_backlog",
        f"CASE WHEN {resolved_on(day)} THEN {hours_between('created_at', 'coalesce(resolved_at, updated_at)')} END AS resolve_h",
        "inline(array(named_struct('dimension', 'all', 'name', 'all'), named_struct('dimension', 'queue', 'name', queue), "
        "named_struct('dimension', 'agent', 'name', coalesce(responder, 'Unassigned'))))").where(
        "name IS NOT NULL")
    agg = flagged.groupBy("dimension", "name").agg(
        E("count_if(is_created) AS created"), E("count_if(is_resolved) AS resolved"), E("count_if(is_backlog) AS backlog"),
        E("count_if(is_created AND fr_escalated = false) AS _frt_ok"), E("count_if(is_created AND fr_escalated IS NOT NULL) AS _frt_n"),
        E("count_if(is_resolved AND escalated = false) AS _res_ok"), E("count_if(is_resolved AND escalated IS NOT NULL) AS _res_n"),
        E("avg(resolve_h) AS _mean"))
    p90 = pick_by_rank(flagged.where("resolve_h IS NOT NULL"), ["dimension", "name"], "resolve_h", p90_rank, "p90_resolve_h")
    return (agg.where("created + resolved + backlog > 0").join(p90, ["dimension", "name"], "left")
            .selectExpr("dimension", "name", "created", "resolved", "backlog",
                        f"{pct('_frt_ok', '_frt_n', 1)} AS frt_sla_pct", f"{pct('_res_ok', '_res_n', 1)} AS res_sla_pct",
                        "CAST(round(CAST(_mean AS decimal(38,6)), 2) AS double) AS mean_resolve_h", "p90_resolve_h"))


def ticket_reply_quality(tickets: DataFrame, messages: DataFrame, day: dt.date, quick_minutes: int = 30) -> DataFrame:
    """Per agent, resolved tickets split into publicly replied, note only and nothing."""
    resolved = tickets.where(resolved_on(day)).selectExpr(
        "ticket_id", "coalesce(responder, 'Unassigned') AS agent",
        f"updated_at < created_at + INTERVAL {quick_minutes} MINUTES AS quick")
    kinds = messages.groupBy("ticket_id").agg(
        E("bool_or(incoming = false AND private = false) AS replied"), E("bool_or(private = true) AS noted"))
    return (resolved.join(kinds, "ticket_id", "left").groupBy("agent")
            .agg(E("count(1) AS resolved"), E("count_if(coalesce(replied, false)) AS replied"),
                 E("count_if(NOT coalesce(replied, false) AND coalesce(noted, false)) AS note_only"),
                 E("count_if(NOT coalesce(replied, false) AND NOT coalesce(noted, false)) AS nothing"),
                 E("count_if(quick) AS quick"))
            .selectExpr("agent", "resolved", "replied", "note_only", "nothing",
                        f"{pct('replied', 'resolved', 1)} AS reply_pct", "quick"))


def done_candidates(tickets: DataFrame, messages: DataFrame, phrases: Sequence[str] = DONE_PHRASES,
                    k: int = 40, chars: int = 240) -> DataFrame:
    """Open tickets whose subject says the matter is finished: the first ``k`` by queue
    (missing last), then id, with the last message on one line."""
    subject = "lower(coalesce(subject, ''))"
    cand = tickets.where(f"{is_open()} AND {contains_any(subject, phrases)}")
    top = cand.select("ticket_id", "queue", "subject", "description").orderBy(
        E("queue").asc_nulls_last(), E("ticket_id")).limit(k)
    last = last_message(top, messages.join(top.select("ticket_id"), "ticket_id", "left_semi"))
    return top.join(last, "ticket_id").selectExpr(
        "ticket_id", "queue", "subject", f"substr(regexp_replace(text, '\\\\s+', ' '), 1, {chars}) AS last")


def triage_candidates(scored: DataFrame, tickets: DataFrame, messages: DataFrame, k: int | None = 50,
                      include_tagged: bool = False) -> DataFrame:
    """Top ``k`` open tickets by rule score without a severity tag yet, with context:
    the thread for reds, the last message for the others. The limit comes first,
    so only the chosen tickets' conversations are read. Without ``k`` all are taken."""
    pool = scored if include_tagged else scored.where("NOT exists(coalesce(tags, array()), t -> startswith(t, 'rag-'))")
    top = pool.select("ticket_id", "score", "severity", "created_at", "description")
    if k is not None:
        top = top.orderBy(E("score").desc(), E("created_at"), E("ticket_id")).limit(k)
    msgs = messages.join(top.select("ticket_id"), "ticket_id", "left_semi")
    thread = ticket_thread(top, msgs).select("ticket_id", "thread")
    last = last_message(top, msgs).select("ticket_id", "text")
    return top.join(thread, "ticket_id").join(last, "ticket_id").selectExpr(
        "ticket_id", "score", "severity", "CASE WHEN severity = 'red' THEN thread ELSE text END AS context")


def notes_backfill_queue(scored: DataFrame, messages: DataFrame, as_of: dt.datetime, max_age_h: float = 120) -> DataFrame:
    """Red and amber open tickets within the age limit that have no agent note yet:
    reds first, then the youngest."""
    age = hours_between("created_at", ts(as_of))
    noted = messages.where("private = true").select("ticket_id").distinct()
    rows = (scored.where(f"severity IN ('red', 'amber') AND created_at IS NOT NULL AND {age} <= {max_age_h}")
            .join(noted, "ticket_id", "left_anti")
            .selectExpr("ticket_id", "severity", f"{age} AS age_h", "created_at"))
    ranked = global_positions(rows, [E("severity = 'red'").desc(), E("created_at").desc(), E("ticket_id")])
    return ranked.select("ticket_id", "severity", "age_h", E("CAST(position AS int) AS position"))


def backlog_trend(history: DataFrame, n: int = 60) -> DataFrame:
    """Over the last ``n`` daily snapshots: red share per day, and the change in
    open and red tickets from the first to the last of them."""
    recent = history.selectExpr("*", "row_number() OVER (ORDER BY snapshot_date DESC) AS _rn").where(f"_rn <= {n}")
    w = "OVER (ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return recent.selectExpr(
        "snapshot_date", "open", "red", f"{pct('red', 'open', 1)} AS red_pct",
        f"open - first(open) {w} AS open_change", f"red - first(red) {w} AS red_change")


def triage_run_summary(actions: DataFrame) -> DataFrame:
    """Tickets per severity and per lane, with totals resolved, flagged and skipped."""
    rows = actions.selectExpr("inline(array(named_struct('dimension', 'severity', 'value', rag), "
                              "named_struct('dimension', 'lane', 'value', lane), "
                              "named_struct('dimension', 'all', 'value', 'all')))", "close", "flag", "skip")
    return rows.groupBy("dimension", "value").agg(
        E("count(1) AS tickets"), E("count_if(close) AS resolved"), E("count_if(flag) AS flagged"),
        E("count_if(skip) AS skipped"))


def queue_members(roster: DataFrame) -> DataFrame:
    return roster.selectExpr("agent", "position", "explode(coalesce(queues, array())) AS queue")
