WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
), catalog AS (
    SELECT * FROM product_versions
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, version_id DESC) = 1
)
SELECT area, sum(view_count)::BIGINT AS area_views, count(*) AS product_count,
       list({'product_id': product_id, 'view_count': view_count, 'title': title, 'list_price': list_price}
            ORDER BY view_count DESC, product_id)[1:3] AS top_products
FROM pairs LEFT JOIN catalog USING (product_id) GROUP BY area
