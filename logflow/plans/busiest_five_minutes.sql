-- Per sender, the largest count of messages in a window [m, m + 5 minutes).
WITH u AS (SELECT DISTINCT msg_id, sender, publish_time FROM messages WHERE sender IS NOT NULL),
m AS (SELECT sender, date_trunc('minute', publish_time) AS minute, count(*) AS n FROM u GROUP BY 1, 2),
s AS (SELECT DISTINCT sender, minute - to_minutes(k) AS start FROM m, range(0, 5) r(k)),
w AS (SELECT s.sender, s.start, sum(m.n) AS cnt
      FROM s JOIN m ON m.sender = s.sender AND m.minute >= s.start
                    AND m.minute < s.start + INTERVAL 5 MINUTE
      GROUP BY 1, 2)
SELECT sender, cnt AS peak, start AS peak_start
FROM (SELECT *, row_number() OVER (PARTITION BY sender ORDER BY cnt DESC, start) AS rn FROM w)
WHERE rn = 1
