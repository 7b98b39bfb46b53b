WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
), totals AS (
    SELECT territory, product_id, sum(pairs.view_count)::BIGINT AS view_count, count(*) AS area_count,
           first(area ORDER BY pairs.view_count DESC, area) AS leading_area,
           max(pairs.view_count) / sum(pairs.view_count) AS leading_share
    FROM pairs LEFT JOIN area_directory USING (area) GROUP BY territory, product_id
)
SELECT territory, row_number() OVER (PARTITION BY territory ORDER BY view_count DESC, product_id) AS rank,
       * EXCLUDE (territory)
FROM totals QUALIFY rank <= 3
