-- Compares the rows themselves; the checksums must come to the same verdicts.
SELECT
    src_table,
    left(md5(row_key), 2) AS key_range,
    count(m.usable) AS mirror_rows,
    count(e.usable) AS export_rows,
    bool_and(m.whole_row IS NOT DISTINCT FROM e.whole_row) AS agrees
FROM live_rows_at_export AS m
FULL JOIN clean_rows AS e USING (src_table, row_key)
GROUP BY ALL
