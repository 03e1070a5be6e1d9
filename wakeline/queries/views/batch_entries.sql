WITH arrays AS (
    SELECT batch_no, 'orders' AS src_table, content -> '$.orders[*]' AS entries
    FROM readable_batches
    UNION ALL SELECT batch_no, 'order_items', content -> '$.order_items[*]' FROM readable_batches
    UNION ALL SELECT batch_no, 'order_payments', content -> '$.order_payments[*]'
    FROM readable_batches
),
listed AS (
    SELECT
        batch_no,
        src_table,
        CAST(generate_subscripts(entries, 1) AS INTEGER) AS entry_no,
        unnest(entries) AS doc
    FROM arrays
)
SELECT * FROM TYPED(listed)
