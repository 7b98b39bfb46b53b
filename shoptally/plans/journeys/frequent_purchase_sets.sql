WITH RECURSIVE contents AS (
    SELECT DISTINCT session_id, product_id FROM shop_events
    WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT session_id) AS total FROM contents
), occurrences AS (
    SELECT DISTINCT session_id, []::VARCHAR[] AS product_ids FROM contents
    UNION ALL
    SELECT session_id, list_append(product_ids, product_id) AS longer
    FROM occurrences JOIN contents USING (session_id)
    WHERE len(product_ids) = 0 OR product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) * 1000 >= greatest(2000, (SELECT total FROM baskets))
)
SELECT product_ids, len(product_ids) AS set_size, count(*) AS basket_count,
       count(*) / (SELECT total FROM baskets) AS support
FROM occurrences WHERE len(product_ids) >= 2 GROUP BY product_ids
