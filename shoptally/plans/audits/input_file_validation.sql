WITH lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM event_lines
)
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (json_type(doc) IS DISTINCT FROM 'OBJECT') AS non_object_lines,
       count(*) FILTER (json_type(doc) = 'OBJECT' AND (doc->>'event_type') IS NULL) AS no_event_type,
       count(*) FILTER (json_type(doc) = 'OBJECT' AND (doc->>'address_name') IS NULL) AS no_address,
       count(*) - count(DISTINCT line_text) AS repeated_lines,
       non_object_lines + no_event_type = 0 AS category_job_ok,
       non_object_lines + no_event_type + no_address = 0 AS area_job_ok
FROM lines GROUP BY file_name
