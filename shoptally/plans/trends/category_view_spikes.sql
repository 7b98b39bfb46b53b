WITH counts AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, category_id, count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' AND event_time IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT c.event_date, c.category_id, c.view_count, count(DISTINCT past.event_date) AS past_days,
           coalesce(sum(past.view_count) FILTER (past.category_id IS NOT DISTINCT FROM c.category_id), 0) AS past_views
    FROM counts c JOIN counts past ON past.event_date BETWEEN c.event_date - 7 AND c.event_date - 1
    WHERE c.view_count >= 20 GROUP BY 1, 2, 3
)
SELECT event_date, category_id, view_count, past_views / 7 AS baseline
FROM compared WHERE past_days = 7 AND view_count * 7 >= past_views * 3
