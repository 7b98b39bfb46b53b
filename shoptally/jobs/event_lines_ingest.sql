WITH lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM event_lines
), parsed AS (
    SELECT line_id, doc->>'event_type' AS event_type, doc->>'category_id' AS category_id,
           doc->>'product_id' AS product_id, doc->>'address_name' AS address_name,
           replace(doc->>'address_name', chr(160), '') AS area,
           doc->>'user_id' AS user_id, doc->>'session_id' AS session_id,
           doc->>'event_time' AS time_text, try_cast(doc->>'event_time' AS TIMESTAMP) AS guess
    FROM lines WHERE json_type(doc) = 'OBJECT'
), timed AS (
    SELECT * EXCLUDE (time_text, guess),
           CASE WHEN year(guess) BETWEEN 1 AND 9999 AND strftime(guess, '%Y-%m-%d %H:%M:%S') = time_text
                THEN guess END AS utc
    FROM parsed
)
SELECT * EXCLUDE (utc), utc AT TIME ZONE 'UTC' AS event_time, utc::DATE AS event_date FROM timed
