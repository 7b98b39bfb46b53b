WITH counts AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE AS week_start, product_id,
           count(*) AS view_count
    FROM shop_events WHERE event_type = 'view' AND event_time IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(prior.view_count, 0) AS previous_views, this.view_count - previous_views AS gain
    FROM counts this LEFT JOIN counts prior
      ON prior.product_id = this.product_id AND prior.week_start = this.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, product_id) AS rank,
       * EXCLUDE (week_start)
FROM gains WHERE gain > 0 QUALIFY rank <= 10
