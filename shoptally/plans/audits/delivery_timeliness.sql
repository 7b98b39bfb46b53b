WITH delays AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
           (epoch_us(received_at) - epoch_us(event_time)) / 60e6 AS minutes
    FROM shop_events
)
SELECT received_date, count(*) AS deliveries,
       count(*) FILTER (minutes BETWEEN -5 AND 120) AS timely,
       count(*) FILTER (minutes > 120) AS late,
       count(*) FILTER (minutes < -5) AS ahead,
       count(*) FILTER (minutes IS NULL) AS undated,
       timely / deliveries AS timely_share
FROM delays GROUP BY received_date
