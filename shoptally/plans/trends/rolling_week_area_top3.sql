WITH counts AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE + age AS window_end,
           replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS age FROM shop_events)
    WHERE event_type = 'view' AND event_time IS NOT NULL GROUP BY ALL
)
SELECT window_end, area,
       row_number() OVER (PARTITION BY window_end, area ORDER BY view_count DESC, product_id) AS rank,
       product_id, view_count
FROM counts QUALIFY rank <= 3
