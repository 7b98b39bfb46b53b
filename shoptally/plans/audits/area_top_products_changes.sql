WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
), top3 AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY view_count DESC, product_id) AS rank
    FROM pairs QUALIFY rank <= 3
), stored_rows AS (
    SELECT row_key, max(cell_value) FILTER (qualifier = 'area') AS area,
           max(cell_value) FILTER (qualifier = 'product_id') AS product_id,
           max(cell_value) FILTER (qualifier = 'viewCount') AS old_views
    FROM stored_cells WHERE store_table = 'top3' AND column_family = 'top3_area_count' GROUP BY ALL
), stored_pairs AS (
    SELECT * FROM stored_rows QUALIFY row_number() OVER (PARTITION BY area, product_id ORDER BY row_key) = 1
)
SELECT coalesce(n.area, o.area) AS area, coalesce(n.product_id, o.product_id) AS product_id,
       old_views, view_count AS new_views,
       CASE WHEN row_key IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN old_views = view_count::VARCHAR THEN 'same' ELSE 'changed' END AS change
FROM top3 n FULL JOIN stored_pairs o
  ON n.area IS NOT DISTINCT FROM o.area AND n.product_id IS NOT DISTINCT FROM o.product_id
