WITH parsed AS (
    SELECT doc->>'event_type' AS event_type, doc->>'category_id' AS category_id,
           doc->>'product_id' AS product_id, doc->>'address_name' AS address_name
    FROM (SELECT CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM event_lines)
    WHERE json_type(doc) = 'OBJECT'
), pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM parsed WHERE event_type = 'view' GROUP BY ALL
), top3 AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY view_count DESC, product_id) AS rank
    FROM pairs QUALIFY rank <= 3
), owners AS (
    SELECT coalesce(area, 'null') || coalesce(product_id, 'null') AS row_key,
           area, product_id, view_count::VARCHAR AS viewCount
    FROM top3 QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY view_count DESC, area, product_id) = 1
)
SELECT row_key, 'top3_area_count' AS family, qualifier, value
FROM owners UNPIVOT (value FOR qualifier IN (area, product_id, viewCount))
