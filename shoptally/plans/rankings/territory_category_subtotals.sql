SELECT CASE grouping(territory, area, category_id)
           WHEN 0 THEN 'territory_area_category' WHEN 1 THEN 'territory_area' WHEN 2 THEN 'territory_category'
           WHEN 3 THEN 'territory' WHEN 6 THEN 'category' ELSE 'total'
       END AS level,
       territory, area, category_id,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM (SELECT *, replace(address_name, chr(160), '') AS area FROM shop_events) LEFT JOIN area_directory USING (area)
WHERE event_type IN ('view', 'cart', 'purchase')
GROUP BY GROUPING SETS (
    (territory, area, category_id), (territory, area), (territory, category_id), (territory), (category_id), ()
)
HAVING count(*) > 0
