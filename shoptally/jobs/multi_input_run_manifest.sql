WITH lines AS (
    SELECT file_name, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM event_lines
), events AS (
    SELECT file_name, doc->>'event_type' AS event_type, doc->>'category_id' AS category_id,
           doc->>'product_id' AS product_id, replace(doc->>'address_name', chr(160), '') AS area
    FROM lines WHERE json_type(doc) = 'OBJECT'
), top10 AS (
    SELECT category_id, count(*) FILTER (event_type = 'view') AS views FROM events GROUP BY category_id HAVING views > 0
    ORDER BY views DESC, count(*) FILTER (event_type = 'cart') DESC, count(*) FILTER (event_type = 'purchase') DESC,
             category_id NULLS LAST
    LIMIT 10
), top3 AS (
    SELECT area, product_id, count(*) AS views FROM events WHERE event_type = 'view' GROUP BY area, product_id
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY views DESC, product_id NULLS LAST) <= 3
)
SELECT files.file_name, count(e.file_name) AS event_count,
       count(top10.views) FILTER (event_type = 'view') AS top10_views,
       count(top3.views) FILTER (event_type = 'view') AS top3_views
FROM (SELECT DISTINCT file_name FROM event_lines) files
LEFT JOIN events e ON e.file_name = files.file_name
LEFT JOIN top10 ON top10.category_id IS NOT DISTINCT FROM e.category_id
LEFT JOIN top3 ON top3.area IS NOT DISTINCT FROM e.area AND top3.product_id IS NOT DISTINCT FROM e.product_id
GROUP BY files.file_name
