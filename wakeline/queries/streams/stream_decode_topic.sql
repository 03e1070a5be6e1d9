SELECT
    topic_name,
    partition_no,
    offset_no,
    src_table,
    status,
    CASE WHEN status = 'ok' THEN translate(topic_op, 'rcud', 'IIUD') END AS op,
    CASE WHEN status = 'ok' THEN source_ts END AS commit_ts,
    CASE
        WHEN status = 'ok' AND src_table = 'orders' THEN image ->> 'order_id'
        WHEN status = 'ok' AND src_table = 'customers' THEN image ->> 'customer_id'
    END AS row_key
FROM opened_messages
