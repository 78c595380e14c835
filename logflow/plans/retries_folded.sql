-- Same sender and payload under new ids folded into the earliest copy.
WITH u AS (SELECT DISTINCT msg_id, publish_time, sender, value FROM messages),
f AS (SELECT *,
             row_number() OVER (PARTITION BY sender, value ORDER BY publish_time, msg_id) AS rn,
             count(*) OVER (PARTITION BY sender, value) AS copies
      FROM u WHERE value IS NOT NULL)
SELECT msg_id, publish_time, sender, value, copies FROM f WHERE rn = 1
UNION ALL
SELECT msg_id, publish_time, sender, value, 1 AS copies FROM u WHERE value IS NULL
