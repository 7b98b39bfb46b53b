WITH counts AS (
    SELECT category_id,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM shop_events GROUP BY ALL HAVING view_count > 0
), top10 AS (
    SELECT row_number() OVER (ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, category_id) AS rank, *
    FROM counts QUALIFY rank <= 10
), text_rows AS (
    SELECT 'row_key_top' || rank AS row_key, category_id, view_count::VARCHAR AS viewCount,
           cart_count::VARCHAR AS cartCount, purchase_count::VARCHAR AS purchaseCount
    FROM top10
), fresh AS (
    FROM text_rows UNPIVOT (new_value FOR qualifier IN (category_id, viewCount, cartCount, purchaseCount))
), kept AS (
    SELECT row_key, qualifier, cell_value AS old_value
    FROM stored_cells WHERE store_table = 'top10' AND column_family = 'top10_category'
)
SELECT row_key, qualifier, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete' ELSE 'update' END AS change
FROM kept FULL JOIN fresh USING (row_key, qualifier)
WHERE old_value IS DISTINCT FROM new_value
