-- Senders with at least 5% of a day's rows, counted exactly.
WITH c AS (SELECT CAST(timezone('UTC', publish_time) AS DATE) AS day, sender, count(*) AS n
           FROM messages WHERE sender IS NOT NULL GROUP BY 1, 2),
t AS (SELECT day, sum(n) AS total FROM c GROUP BY 1)
SELECT c.day, c.sender, CAST(c.n AS DOUBLE) AS est_rows
FROM c JOIN t USING (day)
WHERE c.n >= 0.05 * t.total
