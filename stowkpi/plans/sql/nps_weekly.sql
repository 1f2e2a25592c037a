-- Weekly net promoter score for collections, redeliveries and combined.
WITH fb AS (SELECT listing_id, min(feedback_date) AS d, min(nps) AS s FROM feedback
            WHERE feedback_date IS NOT NULL AND nps IS NOT NULL GROUP BY listing_id),
ty AS (SELECT listing_id, max(lower(trim(event_type))) AS t FROM transport_jobs GROUP BY listing_id),
j AS (SELECT CAST(date_trunc('week', d) AS DATE) AS week, t, s FROM fb JOIN ty USING (listing_id)),
r AS (SELECT week, t AS type, s FROM j WHERE t IN ('collection', 'redelivery') UNION ALL SELECT week, 'combined', s FROM j)
SELECT week, type, count(*), count(*) FILTER (WHERE s = 100), count(*) FILTER (WHERE s = 0), count(*) FILTER (WHERE s = -100),
  CAST(round(CAST(count(*) FILTER (WHERE s = 100) - count(*) FILTER (WHERE s = -100) AS DECIMAL(38,6)) * 100 / count(*)) AS INT)
FROM r GROUP BY week, type
