WITH loaded AS (
    SELECT * FROM typed_events
    WHERE usable AND contains(src_file, '/LOAD')
    QUALIFY row_number() OVER (PARTITION BY src_table, row_key ORDER BY event_id DESC) = 1
)
SELECT
    src_table,
    row_key,
    CASE WHEN l.usable IS NULL THEN 'I' WHEN c.usable IS NULL THEN 'D' ELSE 'U' END AS op,
    unnest(coalesce(c.whole_row, l.whole_row))
FROM loaded AS l
FULL JOIN clean_rows AS c USING (src_table, row_key)
WHERE l.whole_row IS DISTINCT FROM c.whole_row
