WITH reach AS (
    SELECT category_id,
           count(DISTINCT device_id) FILTER (event_type = 'view') AS viewers,
           count(DISTINCT device_id) FILTER (event_type = 'cart') AS carters,
           count(DISTINCT device_id) FILTER (event_type = 'purchase') AS buyers
    FROM shop_events GROUP BY ALL HAVING viewers > 0
)
SELECT row_number() OVER (ORDER BY viewers DESC, carters DESC, buyers DESC, category_id) AS rank, *
FROM reach QUALIFY rank <= 10
