WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
), owners AS (
    SELECT coalesce(area, 'null') || coalesce(product_id, 'null') AS row_key,
           area, product_id, view_count::VARCHAR AS viewCount
    FROM pairs QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY view_count DESC, area, product_id) = 1
), fresh AS (
    FROM owners UNPIVOT (new_value FOR qualifier IN (area, product_id, viewCount))
), kept AS (
    SELECT row_key, qualifier, cell_value AS old_value
    FROM stored_cells WHERE store_table = 'area_views' AND column_family = 'counts'
)
SELECT row_key, qualifier, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete' ELSE 'update' END AS change
FROM kept FULL JOIN fresh USING (row_key, qualifier)
WHERE old_value IS DISTINCT FROM new_value
