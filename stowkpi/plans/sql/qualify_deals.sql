-- Deals kept as real bookings.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales'))
SELECT deal_id, stage, owner, created_at, move_in, area FROM qual
