-- One landing per (host, path): the earliest, ties to the smaller file_id.
SELECT file_id, host, path, tag, landed_at, copies
FROM (SELECT *,
             row_number() OVER (PARTITION BY host, path ORDER BY landed_at, file_id) AS rn,
             count(*) OVER (PARTITION BY host, path) AS copies
      FROM log_files)
WHERE rn = 1
