-- The event that load-by-load merging applies last to each key.
SELECT * FROM load_winners
QUALIFY row_number() OVER (PARTITION BY src_table, row_key ORDER BY loaded_at DESC) = 1
