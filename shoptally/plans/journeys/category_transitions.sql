WITH first_deliveries AS (
    SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), moves AS (
    SELECT category_id AS from_category,
           lead(category_id) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS to_category
    FROM first_deliveries
    WHERE event_type = 'view' AND session_id IS NOT NULL AND category_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT from_category, to_category, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS move_share
FROM moves WHERE to_category IS NOT NULL GROUP BY from_category, to_category
