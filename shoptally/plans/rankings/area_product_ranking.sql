WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY area ORDER BY view_count DESC, product_id) AS rank,
       view_count / sum(view_count) OVER (PARTITION BY area) AS view_share
FROM pairs
