WITH counts AS (
    SELECT grouping(area) = 1 AS overall, area, category_id,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM (SELECT *, replace(address_name, chr(160), '') AS area FROM shop_events)
    GROUP BY GROUPING SETS ((area, category_id), (category_id)) HAVING view_count > 0
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY overall, area ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, category_id
    ) AS rank
    FROM counts
)
SELECT a.area, a.rank, a.category_id, a.view_count, a.cart_count, a.purchase_count, shop.rank AS overall_rank
FROM ranked a JOIN ranked shop ON shop.overall AND a.category_id IS NOT DISTINCT FROM shop.category_id
WHERE NOT a.overall AND a.rank <= 10
