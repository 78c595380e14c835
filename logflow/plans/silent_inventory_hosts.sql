-- In-service hosts with no message from them in the seven days before 2024-03-05.
WITH s AS (SELECT * FROM machines
           WHERE valid_from <= TIMESTAMPTZ '2024-03-05 00:00:00+00'
             AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-03-05 00:00:00+00')),
seen AS (SELECT sender, max(publish_time) AS last_seen FROM messages
         WHERE publish_time < TIMESTAMPTZ '2024-03-05 00:00:00+00' GROUP BY 1)
SELECT s.hostname, s.machine_id, seen.last_seen
FROM s LEFT JOIN seen ON seen.sender = s.hostname
WHERE seen.last_seen IS NULL OR seen.last_seen < TIMESTAMPTZ '2024-02-27 00:00:00+00'
