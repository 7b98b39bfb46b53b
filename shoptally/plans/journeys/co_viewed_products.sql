WITH views AS (
    SELECT DISTINCT session_id, product_id FROM shop_events WHERE event_type = 'view'
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions
    FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY shared_sessions DESC, other_product_id) AS rank,
       other_product_id, shared_sessions
FROM pairs QUALIFY rank <= 3
