WITH counts AS (
    SELECT category_id,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM shop_events GROUP BY ALL HAVING view_count > 0
), top10 AS (
    SELECT row_number() OVER (ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, category_id) AS rank, *
    FROM counts QUALIFY rank <= 10
), products AS (
    SELECT category_id, product_id, count(*) AS view_count FROM shop_events WHERE event_type = 'view' GROUP BY ALL
)
SELECT c.rank AS category_rank, c.category_id,
       row_number() OVER (PARTITION BY c.rank ORDER BY p.view_count DESC, product_id) AS product_rank,
       product_id, p.view_count, p.view_count / c.view_count AS view_share
FROM top10 c JOIN products p ON c.category_id IS NOT DISTINCT FROM p.category_id
QUALIFY product_rank <= 3
