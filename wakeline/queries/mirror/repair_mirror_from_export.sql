SELECT order_row.*, action = 'deleted' AS _deleted, action
FROM (
    SELECT
        coalesce(e.order_row, m.order_row) AS order_row,
        CASE
            WHEN m.usable IS NULL THEN 'inserted'
            WHEN e.order_row IS NOT DISTINCT FROM m.order_row THEN 'unchanged'
            WHEN e.usable THEN 'updated'
            WHEN row_key IN (SELECT row_key FROM csv_lines WHERE src_table = 'orders') THEN 'held'
            ELSE 'deleted'
        END AS action
    FROM live_rows_at_export AS m
    FULL JOIN clean_rows AS e USING (src_table, row_key)
    WHERE src_table = 'orders'
)
