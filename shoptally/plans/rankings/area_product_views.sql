SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
FROM shop_events WHERE event_type = 'view' GROUP BY ALL
