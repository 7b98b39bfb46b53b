WITH items AS (
    SELECT 'category' AS level, category_id AS item_id, event_type FROM shop_events
    UNION ALL
    SELECT 'product', product_id, event_type FROM shop_events
)
SELECT level, item_id, count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM items GROUP BY ALL HAVING count(*) FILTER (event_type = 'view') = 0 AND cart_count + purchase_count > 0
