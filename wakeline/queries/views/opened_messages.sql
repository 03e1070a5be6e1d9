-- The distinct messages of the table topics, with their envelopes opened.
WITH envelopes AS (
    SELECT
        *,
        TRY_CAST(message_value AS JSON) AS parsed,
        CASE WHEN json_type(parsed -> 'payload') = 'OBJECT' THEN parsed -> 'payload' ELSE parsed END
            AS envelope,
        envelope ->> 'op' AS topic_op,
        CASE WHEN topic_op = 'd' THEN envelope -> 'before' ELSE envelope -> 'after' END AS image,
        envelope ->> '$.source.ts_ms' AS millis
    FROM (SELECT DISTINCT * FROM topic_messages)
    WHERE starts_with(topic_name, 'dbserver1.inventory.')
)
SELECT
    topic_name,
    partition_no,
    offset_no,
    message_value,
    topic_name[21:] AS src_table,
    CASE
        WHEN message_value IS NULL THEN 'tombstone'
        WHEN topic_op IN ('r', 'c', 'u', 'd') AND json_type(image) = 'OBJECT' THEN 'ok'
        ELSE 'rejected'
    END AS status,
    topic_op,
    CASE WHEN regexp_full_match(millis, '\d{13}') THEN epoch_ms(CAST(millis AS BIGINT)) END
        AS source_ts,
    image,
    envelope -> 'before' AS before_image
FROM envelopes
