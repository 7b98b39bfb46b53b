WITH pairs AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY view_count DESC, product_id) AS rank FROM pairs
)
SELECT area, view_count, count(*) AS tied_products, count(*) FILTER (rank <= 3) AS open_places
FROM ranked GROUP BY ALL HAVING min(rank) <= 3 AND max(rank) > 3
