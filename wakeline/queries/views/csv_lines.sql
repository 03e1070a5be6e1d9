-- Every line of the export, typed; cells holds its text with the spellings of null removed.
WITH lines AS (
    SELECT 'customers' AS src_table, to_json(t) AS line FROM csv_customers AS t
    UNION ALL SELECT 'sellers', to_json(t) FROM csv_sellers AS t
    UNION ALL SELECT 'products', to_json(t) FROM csv_products AS t
    UNION ALL SELECT 'product_category_name_translation', to_json(t)
        FROM csv_product_category_name_translation AS t
    UNION ALL SELECT 'orders', to_json(t) FROM csv_orders AS t
    UNION ALL SELECT 'order_items', to_json(t) FROM csv_order_items AS t
    UNION ALL SELECT 'order_payments', to_json(t) FROM csv_order_payments AS t
),
filled AS (
    SELECT
        src_table,
        to_json(map_from_entries([
            cell FOR cell IN map_entries(CAST(line AS MAP(VARCHAR, VARCHAR)))
            IF cell.value NOT IN (
                '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            )
        ])) AS cells,
        cells AS doc
    FROM lines
)
SELECT * FROM TYPED(filled)
