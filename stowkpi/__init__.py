"""stowkpi: operations analytics for a self-storage business, built on Spark.

The library turns raw extracts (invoices, CRM deals, transport jobs, leads,
contact-centre tasks and events, helpdesk tickets, call transcripts) into
revenue, receivables, sales, contact-centre, commission, helpdesk and
call-grading reports.

Layout:

- ``sources``   declared schemas and readers for raw tables, landed API pages
                and spreadsheet exports;
- ``functions`` column expressions shared by the operators (ratios, ladders,
                periods, text cleaning, rank picks);
- ``operators`` pure ``DataFrame -> DataFrame`` transformations, one module
                per business domain;
- ``sinks``     idempotent table writers (upsert, window replace, snapshots)
                and report documents;
- ``plans``     the standard report runs and scheduled jobs that wire sources,
                operators and sinks together;
- ``streaming`` Structured Streaming twins of the incremental jobs.
"""

__version__ = "0.1.0"
