WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
), totals AS (
    SELECT *, sum(view_count) OVER (PARTITION BY area) AS area_views,
           sum(view_count) OVER (PARTITION BY product_id) AS product_views, sum(view_count) OVER () AS all_views
    FROM pairs WHERE area IS NOT NULL AND product_id IS NOT NULL
)
SELECT area,
       row_number() OVER (
           PARTITION BY area ORDER BY (view_count::HUGEINT << 80) // product_views DESC, view_count DESC, product_id
       ) AS rank,
       product_id, view_count, (view_count / area_views) / (product_views / all_views) AS lift
FROM totals WHERE view_count >= 5 QUALIFY rank <= 3
