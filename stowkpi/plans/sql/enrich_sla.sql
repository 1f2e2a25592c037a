-- Hours to first response and resolution per ticket, with flags.
SELECT ticket_id,
  round(CAST((epoch_us(first_responded_at) - epoch_us(created_at)) AS DECIMAL(38,6)) / 3600000000, 2),
  round(CAST((epoch_us(resolved_at) - epoch_us(created_at)) AS DECIMAL(38,6)) / 3600000000, 2),
  first_responded_at IS NOT NULL, coalesce(fr_escalated, false), coalesce(escalated, false)
FROM tickets
