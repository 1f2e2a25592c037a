"""Dates of the standard report runs.

The extracts cover 2025-01-01 to 2026-06-30; the standard runs report as of
the end of that span. Every run function takes these as keyword defaults, so
a scheduler passes its own dates instead.
"""

import datetime as dt

REPORT_START = dt.date(2025, 1, 1)
AS_OF = dt.date(2026, 6, 30)            # month-end close of the receivables and bookings runs
MTD_ANCHOR = dt.date(2026, 6, 20)       # month-to-date anchor of revenue and sales pace
TRIAGE_AS_OF = dt.datetime(2026, 7, 1, 0, 0, tzinfo=dt.timezone.utc)   # helpdesk triage instant
HELPDESK_DAY = dt.date(2026, 6, 15)     # day of the daily helpdesk KPI run
WEEK_CURRENT = (dt.date(2026, 6, 22), dt.date(2026, 6, 28))
WEEK_PRIOR = (dt.date(2025, 6, 23), dt.date(2025, 6, 29))
CSAT_WINDOW = (dt.date(2026, 4, 6), dt.date(2026, 6, 28))
CURRENT_WEEK = dt.date(2026, 6, 29)     # Monday of the current call-grading week
DIALS_WINDOW = (dt.date(2026, 5, 1), dt.date(2026, 5, 31))
SALES_REFRESH_START = dt.date(2026, 6, 1)
NEW_REPLIES_BASELINE = dt.datetime(2026, 6, 1, 0, 0, tzinfo=dt.timezone.utc)
SERVICE_RUN_DATE = dt.date(2026, 6, 22)   # Monday of the contact-centre windows report
