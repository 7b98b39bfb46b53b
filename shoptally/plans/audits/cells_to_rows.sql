WITH cells AS (
    SELECT *, CASE WHEN regexp_full_match(cell_value, '-?[0-9]+') THEN try_cast(cell_value AS BIGINT) END AS number
    FROM stored_cells
)
SELECT store_table, row_key, column_family,
       max(cell_value) FILTER (qualifier = 'area') AS area,
       max(cell_value) FILTER (qualifier = 'product_id') AS product_id,
       max(cell_value) FILTER (qualifier = 'category_id') AS category_id,
       max(number) FILTER (qualifier = 'viewCount') AS view_count,
       max(number) FILTER (qualifier = 'cartCount') AS cart_count,
       max(number) FILTER (qualifier = 'purchaseCount') AS purchase_count,
       count(*) FILTER (qualifier IN ('viewCount', 'cartCount', 'purchaseCount') AND number IS NULL) AS bad_counts,
       count(*) AS cell_count
FROM cells GROUP BY ALL
