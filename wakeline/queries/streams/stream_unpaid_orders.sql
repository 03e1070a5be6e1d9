WITH inserts AS (
    SELECT src_table, order_id, commit_ts FROM typed_events
    WHERE op = 'I' AND order_id IS NOT NULL AND commit_ts IS NOT NULL
),
created AS (
    SELECT order_id, min(commit_ts) AS created_at FROM inserts WHERE src_table = 'orders' GROUP BY 1
)
SELECT order_id, created_at, min(commit_ts) AS first_payment_at
FROM created
LEFT JOIN (FROM inserts WHERE src_table = 'order_payments') USING (order_id)
GROUP BY order_id, created_at
HAVING count(*) FILTER (abs(epoch_us(commit_ts) - epoch_us(created_at)) <= 600000000) = 0
