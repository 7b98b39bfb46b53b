SELECT category_id,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       cart_count / view_count AS cart_rate,
       purchase_count / view_count AS purchase_rate,
       purchase_count / nullif(cart_count, 0) AS checkout_rate
FROM shop_events GROUP BY category_id HAVING view_count > 0
