WITH first_deliveries AS (
    SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), catalog AS (
    SELECT * FROM product_versions
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, version_id DESC) = 1
), earnings AS (
    SELECT replace(address_name, chr(160), '') AS area, brand,
           sum(price)::DECIMAL(22, 2) AS revenue, count(*) AS purchase_count
    FROM first_deliveries LEFT JOIN catalog USING (product_id)
    WHERE event_type = 'purchase' AND price > 0 GROUP BY ALL
)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY revenue DESC, brand) AS rank,
       brand, revenue, purchase_count
FROM earnings QUALIFY rank <= 3
