SELECT src_table, op, count(*) AS rows_cnt FROM cdc_events GROUP BY ALL
