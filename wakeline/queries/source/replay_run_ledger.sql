WITH entries AS (
    SELECT
        batch_no,
        entry_no,
        order_id,
        row_number() OVER (PARTITION BY order_id ORDER BY batch_no, entry_no) = 1
            AND order_id NOT IN (SELECT row_key FROM clean_rows WHERE src_table = 'orders') AS is_new
    FROM batch_entries
    WHERE src_table = 'orders'
)
SELECT
    batch_no,
    count(entry_no) AS listed,
    count(entry_no) - count(order_id) AS skipped,
    count(order_id) FILTER (is_new) AS inserted,
    count(order_id) FILTER (NOT is_new) AS ignored,
    lag(count(DISTINCT order_id), 1, 0) OVER (ORDER BY batch_no) AS finalised
FROM applied_batches
LEFT JOIN entries USING (batch_no)
GROUP BY batch_no
