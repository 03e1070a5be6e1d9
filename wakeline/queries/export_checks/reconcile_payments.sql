WITH owed AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS item_total
    FROM clean_rows WHERE src_table = 'order_items' GROUP BY order_id
),
paid AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS paid_total
    FROM clean_rows WHERE src_table = 'order_payments' GROUP BY order_id
)
SELECT
    order_id,
    item_total,
    paid_total,
    coalesce(paid_total, 0) - coalesce(item_total, 0) AS difference,
    CASE
        WHEN item_total IS NULL THEN 'no_items'
        WHEN paid_total IS NULL THEN 'no_payments'
        WHEN difference > 0 THEN 'overpaid'
        WHEN difference < 0 THEN 'underpaid'
    END AS finding
FROM owed FULL JOIN paid USING (order_id)
WHERE finding IS NOT NULL
