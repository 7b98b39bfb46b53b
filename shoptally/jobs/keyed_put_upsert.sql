WITH valid_puts AS (
    SELECT * FROM cell_puts
    WHERE row_key <> '' AND column_family <> '' AND len(qualifiers) > 0
      AND list_count(qualifiers) = len(qualifiers)
      AND list_count(cell_values[1:len(qualifiers)]) = len(qualifiers)
), put_cells AS (
    SELECT store_table, row_key, column_family, qualifiers[i] AS qualifier, cell_values[i] AS cell_value,
           put_id, issued_at
    FROM (SELECT *, generate_subscripts(qualifiers, 1) AS i FROM valid_puts)
    QUALIFY row_number() OVER (
        PARTITION BY store_table, row_key, column_family, qualifier ORDER BY issued_at DESC, put_id DESC, i DESC
    ) = 1
)
SELECT store_table, row_key, column_family, qualifier,
       coalesce(put_cells.cell_value, stored_cells.cell_value) AS cell_value, put_id
FROM stored_cells FULL JOIN put_cells USING (store_table, row_key, column_family, qualifier)
