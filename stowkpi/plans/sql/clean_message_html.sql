-- Plain-text excerpt of each HTML message body.
WITH s AS (SELECT message_id, regexp_replace(body_html, '<[^>]*>', ' ', 'g') AS t FROM ticket_messages WHERE body_html IS NOT NULL),
d AS (SELECT message_id, replace(replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
        '&#39;', ''''), '&nbsp;', chr(160)), '&amp;', '&') AS t FROM s),
c AS (SELECT message_id, trim(regexp_replace(t, '[\s\x{00a0}]+', ' ', 'g')) AS t FROM d)
SELECT message_id, CASE WHEN length(t) <= 550 THEN t ELSE substr(t, 1, 550) || '…' END FROM c
