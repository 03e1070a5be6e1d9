WITH numbered AS (
    SELECT
        *,
        row_number() OVER newest_first AS age,
        first_value(op = 'D') OVER newest_first AS _deleted,
        first_value(commit_ts) OVER newest_first AS _commit_ts
    FROM dated_events
    WHERE src_table = 'order_items'
    WINDOW newest_first AS (
        PARTITION BY row_key ORDER BY commit_ts DESC, loaded_at DESC, event_id DESC
    )
)
SELECT
    order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    _deleted, _commit_ts
FROM numbered
WHERE op <> 'D'
QUALIFY age = min(age) OVER (PARTITION BY row_key)
