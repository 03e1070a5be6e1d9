SELECT event_id, src_table, op, loaded_at, count(*) OVER (PARTITION BY src_table, payload) AS copies
FROM cdc_events
QUALIFY row_number() OVER (PARTITION BY src_table, payload ORDER BY loaded_at, event_id) = 1
