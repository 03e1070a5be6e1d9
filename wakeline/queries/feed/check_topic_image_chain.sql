WITH before_images AS (
    SELECT src_table, partition_no, offset_no, before_image AS doc FROM order_messages
)
SELECT
    partition_no,
    offset_no,
    m.order_id,
    CASE
        WHEN lag(topic_op) OVER in_order IS NULL THEN 'no_predecessor'
        WHEN lag(topic_op) OVER in_order = 'd' THEN 'after_delete'
        WHEN lag(m.order_row) OVER in_order IS DISTINCT FROM b.order_row THEN 'image_mismatch'
    END AS finding,
    lag(offset_no) OVER in_order AS previous_offset_no
FROM order_messages AS m
JOIN TYPED(before_images) AS b USING (partition_no, offset_no)
WINDOW in_order AS (PARTITION BY partition_no, m.order_id ORDER BY offset_no)
QUALIFY topic_op IN ('u', 'd') AND finding IS NOT NULL
