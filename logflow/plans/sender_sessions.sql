-- Sessions per sender split at silences of thirty minutes or more.
WITH u AS (SELECT DISTINCT msg_id, sender, publish_time FROM messages WHERE sender IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(publish_time) OVER w IS NULL
                       OR publish_time - lag(publish_time) OVER w >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM u WINDOW w AS (PARTITION BY sender ORDER BY publish_time)),
n AS (SELECT *, sum(s) OVER (PARTITION BY sender ORDER BY publish_time, msg_id
                             ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT sender, min(publish_time) AS session_start, max(publish_time) AS session_end,
       count(*) AS messages
FROM n GROUP BY sender, sid
