WITH views AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(event_time))) AS quarter,
           unnest([0, 15, 30, 45]) AS minutes_back, replace(address_name, chr(160), '') AS area, product_id
    FROM shop_events
    WHERE event_type = 'view' AND product_id IS NOT NULL
      AND event_time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 5 MINUTE
), counts AS (
    SELECT (quarter - to_minutes(minutes_back)) AT TIME ZONE 'UTC' AS window_start, territory, product_id,
           count(*) AS view_count
    FROM views LEFT JOIN area_directory USING (area) GROUP BY ALL
)
SELECT window_start, territory,
       row_number() OVER (PARTITION BY window_start, territory ORDER BY view_count DESC, product_id) AS rank,
       product_id, view_count
FROM counts QUALIFY rank <= 3
