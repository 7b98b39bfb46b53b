WITH first_deliveries AS (
    SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), activity AS (
    SELECT user_id, date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE AS week,
           first_value(week) OVER history AS cohort_week,
           first_value(replace(address_name, chr(160), '')) OVER history AS area
    FROM first_deliveries WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, event_id)
), cohorts AS (
    SELECT territory, cohort_week, (week - cohort_week) // 7 AS weeks_since, count(DISTINCT user_id) AS active_users
    FROM activity LEFT JOIN area_directory USING (area) GROUP BY ALL
)
SELECT *, active_users / first_value(active_users) OVER (PARTITION BY territory, cohort_week ORDER BY weeks_since)
       AS retention
FROM cohorts
