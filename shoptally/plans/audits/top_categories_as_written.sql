WITH parsed AS (
    SELECT doc->>'event_type' AS event_type, doc->>'category_id' AS category_id,
           doc->>'product_id' AS product_id, doc->>'address_name' AS address_name
    FROM (SELECT CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM event_lines)
    WHERE json_type(doc) = 'OBJECT'
), counts AS (
    SELECT count(*) AS view_count FROM parsed WHERE event_type = 'view' GROUP BY category_id
)
SELECT row_number() OVER (ORDER BY view_count DESC) AS rank, 'view' AS category_id, view_count,
       0::BIGINT AS cart_count, 0::BIGINT AS purchase_count
FROM counts QUALIFY rank <= 10
