-- Message values landed more than once, compared byte for byte.
SELECT min(msg_id) AS first_msg_id, count(*) AS copies, count(DISTINCT msg_id) AS distinct_ids
FROM tick_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
