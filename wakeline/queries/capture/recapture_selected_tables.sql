WITH loads AS (
    SELECT src_table, row_key, whole_row, 1 AS load_no, event_id
    FROM typed_events
    WHERE usable AND contains(src_file, '/LOAD')
    UNION ALL
    SELECT src_table, row_key, whole_row, 2, NULL
    FROM clean_rows
    WHERE starts_with(src_table, 'order') OR src_table = 'sellers'
)
SELECT
    src_table,
    row_key,
    whole_row.*,
    load_no,
    load_no = 1 AND (starts_with(src_table, 'order') OR src_table = 'sellers') AS left_over
FROM loads
QUALIFY row_number() OVER (PARTITION BY src_table, row_key ORDER BY load_no DESC, event_id DESC) = 1
