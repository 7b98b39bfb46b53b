WITH edits AS (
    SELECT * FROM product_versions
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY version_id DESC) = 1
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to FROM edits
), filed AS (
    SELECT event_type, e.category_id AS sent, coalesce(p.category_id, e.category_id) AS category_id
    FROM shop_events e LEFT JOIN periods p
      ON e.product_id = p.product_id AND event_time >= valid_from AND event_time < coalesce(valid_to, 'infinity')
), counts AS (
    SELECT category_id,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count,
           count(*) FILTER (event_type = 'view' AND sent IS DISTINCT FROM category_id) AS refiled_views
    FROM filed GROUP BY category_id HAVING view_count > 0
)
SELECT row_number() OVER (ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, category_id) AS rank, *
FROM counts QUALIFY rank <= 10
