WITH lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM event_lines
), judged AS (
    SELECT line_id, file_name, CASE
        WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
        WHEN NOT json_valid(line_text) THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN (doc->>'event_type') IS NULL THEN 'no_event_type'
        WHEN (doc->>'address_name') IS NULL THEN 'no_address'
    END AS reason, line_text
    FROM lines
)
SELECT * FROM judged WHERE reason IS NOT NULL
