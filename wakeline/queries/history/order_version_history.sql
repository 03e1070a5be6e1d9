WITH states AS (
    SELECT * FROM dated_events
    WHERE src_table = 'orders'
    QUALIFY row_number() OVER (
        PARTITION BY row_key, commit_ts ORDER BY loaded_at DESC, event_id DESC
    ) = 1
),
turns AS (
    SELECT * FROM states
    WINDOW in_order AS (PARTITION BY row_key ORDER BY commit_ts)
    QUALIFY op = 'D'
        OR lag(op, 1, 'D') OVER in_order = 'D'
        OR lag(order_row) OVER in_order IS DISTINCT FROM order_row
)
SELECT
    order_row.*,
    CAST(count(*) FILTER (op <> 'D') OVER in_order AS INTEGER) AS version_no,
    commit_ts AS valid_from,
    lead(commit_ts) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY row_key ORDER BY commit_ts)
QUALIFY op <> 'D'
