WITH judged AS (
    SELECT put_id, store_table, row_key, CASE
        WHEN coalesce(row_key, '') = '' THEN 'no_row_key'
        WHEN coalesce(column_family, '') = '' THEN 'no_family'
        WHEN coalesce(len(qualifiers), 0) = 0 THEN 'no_qualifiers'
        WHEN list_count(qualifiers) < len(qualifiers) THEN 'null_qualifier'
        WHEN coalesce(len(cell_values), 0) < len(qualifiers) THEN 'too_few_values'
        WHEN list_count(cell_values[1:len(qualifiers)]) < len(qualifiers) THEN 'null_value'
    END AS reason
    FROM cell_puts
)
SELECT *, count(*) AS attempts FROM judged WHERE reason IS NOT NULL GROUP BY ALL
