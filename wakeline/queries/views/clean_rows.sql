-- The export with one row per key; keys with conflicting rows are left out.
SELECT * FROM (SELECT DISTINCT * EXCLUDE (cells, bad_times) FROM csv_lines WHERE usable)
QUALIFY count(*) OVER (PARTITION BY src_table, row_key) = 1
