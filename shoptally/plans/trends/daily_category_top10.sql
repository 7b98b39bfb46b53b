WITH counts AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, category_id,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM shop_events WHERE event_time IS NOT NULL GROUP BY ALL HAVING view_count > 0
), ranked AS (
    SELECT event_date, row_number() OVER (
        PARTITION BY event_date ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, category_id
    ) AS rank, * EXCLUDE (event_date)
    FROM counts
)
SELECT today.*, yesterday.rank AS previous_rank
FROM ranked today LEFT JOIN ranked yesterday
  ON yesterday.event_date = today.event_date - 1 AND yesterday.category_id IS NOT DISTINCT FROM today.category_id
WHERE today.rank <= 10
