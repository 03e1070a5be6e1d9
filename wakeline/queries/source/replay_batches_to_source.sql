WITH entries AS (SELECT * FROM batch_entries JOIN applied_batches USING (batch_no) WHERE usable),
stored AS (
    SELECT src_table, row_key, batch_no, order_tables_row.*
    FROM (SELECT 0 AS batch_no, * FROM clean_rows UNION ALL BY NAME SELECT * FROM entries)
    WHERE src_table IN ('orders', 'order_items', 'order_payments')
    QUALIFY row_number() OVER (PARTITION BY src_table, row_key ORDER BY batch_no, entry_no) = 1
),
overwrites AS (
    SELECT * FROM entries
    WHERE src_table = 'orders' AND batch_no + 1 IN (SELECT batch_no FROM applied_batches)
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY batch_no DESC, entry_no DESC) = 1
)
SELECT s.* EXCLUDE (batch_no) REPLACE (
    CASE
        WHEN o.row_key IS NOT NULL THEN o.order_status
        WHEN s.batch_no > 0 AND s.src_table = 'orders' THEN 'processing'
        ELSE s.order_status
    END AS order_status,
    CASE WHEN o.row_key IS NOT NULL THEN o.order_approved_at ELSE s.order_approved_at END
        AS order_approved_at,
    CASE
        WHEN o.row_key IS NOT NULL THEN o.order_delivered_carrier_date
        WHEN s.batch_no = 0 THEN s.order_delivered_carrier_date
    END AS order_delivered_carrier_date,
    CASE
        WHEN o.row_key IS NOT NULL THEN o.order_delivered_customer_date
        WHEN s.batch_no = 0 THEN s.order_delivered_customer_date
    END AS order_delivered_customer_date
)
FROM stored AS s
LEFT JOIN overwrites AS o ON (o.src_table, o.row_key) = (s.src_table, s.row_key)
