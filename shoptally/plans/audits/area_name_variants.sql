SELECT address_name, replace(address_name, chr(160), '') AS area,
       replace(address_name, chr(160) || '+', '') AS literal_area, event_count,
       count(*) OVER (PARTITION BY replace(address_name, chr(160), '')) AS spellings,
       replace(address_name, chr(160), '') IN (SELECT d.area FROM area_directory d) AS listed
FROM (SELECT address_name, count(*) AS event_count FROM shop_events WHERE address_name IS NOT NULL GROUP BY ALL)
