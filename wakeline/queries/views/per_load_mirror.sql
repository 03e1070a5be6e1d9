-- The mirror after one run per load: the last stored values, with the last event's flag and time.
SELECT stored.*, latest.op = 'D' AS _deleted, latest.loaded_at AS _synced_at
FROM load_winners AS stored
JOIN last_events AS latest USING (src_table, row_key)
WHERE stored.op <> 'D'
QUALIFY row_number() OVER (PARTITION BY src_table, row_key ORDER BY stored.loaded_at DESC) = 1
