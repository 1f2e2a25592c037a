"""Declared schemas of the raw extracts and a reader that never infers.

Every raw table is stored as Parquet under one folder, one ``<name>.parquet``
path per table. Reading with the declared schema keeps types stable across
extracts and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_utc

LINE_ITEM = ("struct<line_id:bigint,name:string,description:string,item_total:decimal(18,2),"
             "rate:decimal(18,2),list_rate:decimal(18,2),quantity:decimal(12,2)>")

SCHEMAS: dict[str, str] = {
    "roster": ("raw_name string, match string, agent string, team string, position int, "
               "email string, queues array<string>"),
    "invoices": ("invoice_id bigint, invoice_number string, customer_id string, customer_name string, "
                 "contact_name string, status string, invoice_date date, last_payment_date date, "
                 "total decimal(18,2), balance decimal(18,2), promotion boolean, currency_code string, "
                 f"updated_at timestamp, line_items array<{LINE_ITEM}>"),
    "deals": ("deal_id bigint, deal_name string, stage string, owner string, created_at timestamp, "
              "modified_at timestamp, move_in date, redelivery date, area decimal(12,2), "
              "weekly_price decimal(18,2), tenure_weeks decimal(8,2), took_addon boolean, "
              "contact_name string, listing_id string, order_ref string, email string, phone string, "
              "supplier string"),
    "transport_jobs": ("job_id bigint, listing_id bigint, deal_id bigint, event_type string, "
                       "pickup_date date, fee decimal(18,2), deal_stage string"),
    "feedback": "feedback_id bigint, listing_id bigint, feedback_date date, nps int, comment string",
    "leads": ("lead_id bigint, owner string, pipeline string, stage string, created_at timestamp, "
              "phone string, source string"),
    "contact_tasks": ("task_id bigint, channel string, task_type string, worker string, team string, "
                      "ts timestamp, to_number string, dialled bigint, answered bigint, talk_s bigint, "
                      "wait_s bigint, first_response_s bigint, wrap_s bigint"),
    "chat_messages": ("message_id bigint, conversation_id bigint, idx int, author string, ts timestamp, "
                      "body string"),
    "telephony_events": ("event_id bigint, ts timestamp, ingested_at timestamp, event_type string, "
                         "worker string, team string, activity string, prev_activity string, "
                         "prev_activity_s bigint, task_id bigint, call_id string, customer_call_id string, "
                         "survey_type string, answer string"),
    "tickets": ("ticket_id bigint, queue string, status bigint, priority bigint, subject string, "
                "description string, responder string, tags array<string>, fr_escalated boolean, "
                "escalated boolean, created_at timestamp, updated_at timestamp, due_by timestamp, "
                "fr_due_by timestamp, first_responded_at timestamp, resolved_at timestamp, "
                "closed_at timestamp"),
    "ticket_messages": ("message_id bigint, ticket_id bigint, seq int, ts timestamp, incoming boolean, "
                        "private boolean, body_text string, body_html string"),
    "transcript_lines": ("line_id bigint, call_id bigint, call_started_at string, call_status string, "
                         "call_duration_s bigint, agent string, agent_email string, team string, "
                         "speaker string, is_organiser boolean, line_no int, starts_at double, "
                         "ends_at double, text string"),
    "judgements": ("judgement_id bigint, ticket_id bigint, judged_at timestamp, rag string, lane string, "
                   "action string, reason string, note_draft string"),
    "match_requests": "request_id bigint, listing_id string, email string, phone string, name string",
    "approvals": "id bigint, processed_at timestamp, month string, supplier string, outcome string",
    "weekly_boards": ("board_id bigint, site string, updated_at timestamp, weeks array<date>, "
                      "metrics array<struct<section:string,metric:string,values:array<string>>>"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (on a UTC session, see ``ensure_utc``)."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).invoices``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
