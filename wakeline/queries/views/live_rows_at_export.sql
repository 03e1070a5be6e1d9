SELECT * FROM load_winners
WHERE loaded_at < TIMESTAMP '2024-03-08'
QUALIFY row_number() OVER (PARTITION BY src_table, row_key ORDER BY loaded_at DESC) = 1
    AND op <> 'D'
