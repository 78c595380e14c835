-- Agent steps per landed file from its routing tag.
SELECT file_id, tag,
       CASE WHEN tag = 'ship' THEN 'publish'
            WHEN tag = 'enrich' OR starts_with(tag, 'enrich.') THEN 'enrich,publish'
            ELSE 'parse_time,enrich,publish' END AS steps,
       CASE WHEN tag = 'ship' OR tag = 'enrich' OR starts_with(tag, 'enrich.') THEN tag
            ELSE 'enrich.' || tag END AS parsed_tag,
       'ship' AS out_tag
FROM log_files
