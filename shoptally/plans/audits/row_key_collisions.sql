WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
)
SELECT coalesce(area, 'null') || coalesce(product_id, 'null') AS row_key,
       row_number() OVER (PARTITION BY row_key ORDER BY view_count DESC, area, product_id) AS place,
       area, product_id, view_count, count(*) OVER (PARTITION BY row_key) AS pair_count
FROM pairs QUALIFY pair_count > 1
