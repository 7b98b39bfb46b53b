WITH counts AS (
    SELECT product_id,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM shop_events GROUP BY ALL HAVING view_count > 0
)
SELECT product_id, row_number() OVER best_first AS rank, view_count, cart_count, purchase_count,
       sum(view_count) OVER best_first / sum(view_count) OVER () AS cumulative_view_share
FROM counts WINDOW best_first AS (ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, product_id)
