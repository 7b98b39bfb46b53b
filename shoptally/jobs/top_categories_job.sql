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
), text_rows AS (
    SELECT 'row_key_top' || rank AS row_key, category_id, view_count::VARCHAR AS viewCount,
           cart_count::VARCHAR AS cartCount, purchase_count::VARCHAR AS purchaseCount
    FROM top10
)
SELECT row_key, 'top10_category' AS family, qualifier, value
FROM text_rows UNPIVOT (value FOR qualifier IN (category_id, viewCount, cartCount, purchaseCount))
