WITH views AS (
    SELECT doc->>'product_id' AS product_id, doc->>'address_name' AS address_name
    FROM (SELECT CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM event_lines)
    WHERE json_type(doc) = 'OBJECT' AND (doc->>'event_type') = 'view'
), legacy AS (
    SELECT replace(address_name, chr(160) || '+', '') AS area, product_id, count(*) AS legacy_views,
           row_number() OVER (PARTITION BY area ORDER BY legacy_views DESC, product_id) AS legacy_rank
    FROM views WHERE address_name IS NOT NULL GROUP BY area, product_id
    QUALIFY legacy_rank <= 3 AND product_id IS NOT NULL
), fresh AS (
    SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count,
           row_number() OVER (PARTITION BY area ORDER BY view_count DESC, product_id) AS rank
    FROM views GROUP BY area, product_id QUALIFY rank <= 3
)
SELECT coalesce(l.area, f.area) AS area, coalesce(l.product_id, f.product_id) AS product_id,
       legacy_views, legacy_rank, view_count, rank
FROM legacy l FULL JOIN fresh f ON l.area = f.area AND l.product_id = f.product_id
WHERE legacy_views IS DISTINCT FROM view_count OR legacy_rank IS DISTINCT FROM rank
