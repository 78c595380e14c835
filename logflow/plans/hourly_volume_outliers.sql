-- Sender hours with z >= 4 against the sender's hourly mean and deviation,
-- empty hours between its first and last active hour counting zero.
WITH u AS (SELECT DISTINCT msg_id, sender, publish_time FROM messages WHERE sender IS NOT NULL),
h AS (SELECT sender, date_trunc('hour', publish_time) AS hour, count(*) AS messages FROM u GROUP BY 1, 2),
s AS (SELECT sender, (epoch(max(hour)) - epoch(min(hour))) / 3600 + 1 AS hours,
             sum(messages) AS sm, sum(messages * messages) AS sq FROM h GROUP BY 1),
st AS (SELECT sender, sm / hours AS mean,
              sqrt(greatest(0, sq / hours - (sm / hours) * (sm / hours))) AS sd FROM s)
SELECT h.sender, h.hour, h.messages, (h.messages - st.mean) / st.sd AS z
FROM h JOIN st USING (sender)
WHERE h.messages >= 10 AND st.sd > 0 AND (h.messages - st.mean) / st.sd >= 4
