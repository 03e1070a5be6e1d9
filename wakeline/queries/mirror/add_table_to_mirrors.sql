WITH review_events AS (
    SELECT *, TIMESTAMP '2024-03-14 23:50:00' AS run FROM cdc_events
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-03-15 02:00:00' AS run FROM loadable_records WHERE NOT loaded_before
),
parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc, doc AS review
    FROM review_events
    WHERE src_table = 'order_reviews'
),
winners AS (
    SELECT
        run,
        op,
        review ->> 'review_id' AS review_id,
        review ->> 'review_score' AS score_text,
        CASE WHEN regexp_full_match(score_text, '-?\d+(\.\d+)?')
            THEN TRY_CAST(TRY_CAST(score_text AS DECIMAL(18, 0)) AS INTEGER)
        END AS score,
        struct_pack(
            order_id := review ->> 'order_id',
            review_score := score,
            review_text := review ->> 'review_text'
        ) AS image
    FROM TYPED(parsed)
    WHERE review_id IS NOT NULL AND (score_text IS NULL OR score IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY review_id, run
        ORDER BY commit_ts DESC NULLS FIRST, CASE WHEN row_no IS NULL THEN loaded_at END DESC,
            event_id DESC, src_file DESC, row_no DESC
    ) = 1
)
SELECT
    review_id,
    unnest(last(image ORDER BY run) FILTER (op <> 'D')),
    last(op = 'D' ORDER BY run) AS _deleted,
    max(run) AS _synced_at
FROM winners
GROUP BY review_id
HAVING bool_or(op <> 'D')
