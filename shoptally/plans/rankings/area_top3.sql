WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
), top3 AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY view_count DESC, product_id) AS rank
    FROM pairs QUALIFY rank <= 3
)
SELECT * FROM top3
