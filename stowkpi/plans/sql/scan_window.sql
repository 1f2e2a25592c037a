-- One week of contact-centre events.
SELECT event_id, ts, ingested_at, event_type, worker, team, task_id FROM telephony_events
WHERE ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-06-08 00:00:00+00'
