SELECT
    unnest(last(order_row ORDER BY source_ts, partition_no, offset_no) FILTER (topic_op <> 'd')),
    last(topic_op = 'd' ORDER BY source_ts, partition_no, offset_no) AS _deleted,
    max(source_ts) AS _commit_ts
FROM order_messages
WHERE source_ts IS NOT NULL
GROUP BY row_key
HAVING bool_or(topic_op <> 'd')
