WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
), owners AS (
    SELECT coalesce(area, 'null') || coalesce(product_id, 'null') AS row_key,
           area, product_id, view_count::VARCHAR AS viewCount
    FROM pairs QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY view_count DESC, area, product_id) = 1
)
SELECT row_key, 'counts' AS family, qualifier, value
FROM owners UNPIVOT (value FOR qualifier IN (area, product_id, viewCount))
