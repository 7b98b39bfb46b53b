WITH edits AS (
    SELECT *, row(category_id, brand, title, list_price) AS entry FROM product_versions
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY version_id DESC) = 1
), starts AS (
    SELECT * FROM edits QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       version_id, category_id, brand, title, list_price
FROM starts
