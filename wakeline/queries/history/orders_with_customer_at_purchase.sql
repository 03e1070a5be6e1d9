WITH addresses AS (
    SELECT * FROM dated_events
    WHERE src_table = 'customers'
    QUALIFY row_number() OVER (
        PARTITION BY row_key, commit_ts ORDER BY loaded_at DESC, event_id DESC
    ) = 1
)
SELECT
    o.order_id,
    o.customer_id,
    o.order_purchase_timestamp,
    if(a.op = 'D', NULL, a.customer_zip_code_prefix) AS customer_zip_code_prefix,
    if(a.op = 'D', NULL, a.customer_city) AS customer_city,
    if(a.op = 'D', NULL, a.customer_state) AS customer_state,
    if(a.op = 'D', NULL, a.commit_ts) AS customer_commit_ts
FROM (FROM live_rows WHERE src_table = 'orders') AS o
ASOF LEFT JOIN addresses AS a
    ON a.customer_id = o.customer_id AND o.order_purchase_timestamp >= a.commit_ts
