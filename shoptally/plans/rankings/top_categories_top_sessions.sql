WITH counts AS (
    SELECT category_id,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM shop_events GROUP BY ALL HAVING view_count > 0
), top10 AS (
    SELECT row_number() OVER (ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, category_id) AS rank, *
    FROM counts QUALIFY rank <= 10
), sessions AS (
    SELECT category_id, session_id, count(*) FILTER (event_type = 'view') AS view_count,
           (sum(count(*)) OVER (PARTITION BY session_id))::BIGINT AS session_events
    FROM shop_events WHERE session_id IS NOT NULL GROUP BY category_id, session_id
)
SELECT c.rank AS category_rank, c.category_id,
       row_number() OVER (PARTITION BY c.rank ORDER BY s.view_count DESC, session_id) AS session_rank,
       session_id, s.view_count, session_events
FROM top10 c JOIN sessions s ON c.category_id IS NOT DISTINCT FROM s.category_id AND s.view_count > 0
QUALIFY session_rank <= 10
