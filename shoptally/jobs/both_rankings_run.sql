WITH parsed AS (
    SELECT doc->>'event_type' AS event_type, doc->>'category_id' AS category_id,
           doc->>'product_id' AS product_id, doc->>'address_name' AS address_name
    FROM (SELECT CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM event_lines)
    WHERE json_type(doc) = 'OBJECT'
), counts AS (
    SELECT category_id,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM parsed GROUP BY ALL HAVING view_count > 0
), top10 AS (
    SELECT row_number() OVER (ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, category_id) AS rank, *
    FROM counts QUALIFY rank <= 10
), pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM parsed WHERE event_type = 'view' GROUP BY ALL
), top3 AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY view_count DESC, product_id) AS rank
    FROM pairs QUALIFY rank <= 3
)
SELECT 'top10' AS report, NULL::VARCHAR AS area, rank, category_id AS item_id, view_count, cart_count, purchase_count
FROM top10
UNION ALL
SELECT 'top3', area, rank, product_id, view_count, NULL, NULL FROM top3
