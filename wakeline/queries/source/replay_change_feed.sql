WITH firsts AS (
    SELECT batch_no, order_row.*
    FROM batch_entries JOIN applied_batches USING (batch_no)
    WHERE src_table = 'orders' AND usable
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY batch_no, entry_no) = 1
)
SELECT batch_no AS step, 'I' AS op, * EXCLUDE (batch_no) REPLACE (
    'processing' AS order_status,
    NULL AS order_delivered_carrier_date,
    NULL AS order_delivered_customer_date
)
FROM firsts
UNION ALL
SELECT batch_no + 1, 'U', * EXCLUDE (batch_no) FROM firsts
WHERE batch_no + 1 IN (SELECT batch_no FROM applied_batches)
