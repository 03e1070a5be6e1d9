-- Types raw_rows(src_table, doc), where doc is a row as a JSON object.
SELECT
    * EXCLUDE (doc, time_texts, int_texts, money_texts, times, ints, moneys),
    times[1] AS commit_ts,
    CASE WHEN src_table IN ('customers', 'orders') THEN doc ->> 'customer_id' END AS customer_id,
    CASE WHEN src_table = 'customers' THEN doc ->> 'customer_unique_id' END AS customer_unique_id,
    CASE WHEN src_table = 'customers' THEN doc ->> 'customer_zip_code_prefix' END
        AS customer_zip_code_prefix,
    CASE WHEN src_table = 'customers' THEN doc ->> 'customer_city' END AS customer_city,
    CASE WHEN src_table = 'customers' THEN doc ->> 'customer_state' END AS customer_state,
    CASE WHEN src_table IN ('sellers', 'order_items') THEN doc ->> 'seller_id' END AS seller_id,
    CASE WHEN src_table = 'sellers' THEN doc ->> 'seller_zip_code_prefix' END
        AS seller_zip_code_prefix,
    CASE WHEN src_table = 'sellers' THEN doc ->> 'seller_city' END AS seller_city,
    CASE WHEN src_table = 'sellers' THEN doc ->> 'seller_state' END AS seller_state,
    CASE WHEN src_table IN ('products', 'order_items') THEN doc ->> 'product_id' END AS product_id,
    CASE WHEN src_table IN ('products', 'product_category_name_translation')
        THEN doc ->> 'product_category_name' END AS product_category_name,
    ints[1] AS product_name_lenght,
    ints[2] AS product_description_lenght,
    ints[3] AS product_photos_qty,
    ints[4] AS product_weight_g,
    ints[5] AS product_length_cm,
    ints[6] AS product_height_cm,
    ints[7] AS product_width_cm,
    CASE WHEN src_table = 'product_category_name_translation'
        THEN doc ->> 'product_category_name_english' END AS product_category_name_english,
    CASE WHEN src_table IN ('orders', 'order_items', 'order_payments')
        THEN doc ->> 'order_id' END AS order_id,
    CASE WHEN src_table = 'orders' THEN doc ->> 'order_status' END AS order_status,
    times[2] AS order_purchase_timestamp,
    times[3] AS order_approved_at,
    times[4] AS order_delivered_carrier_date,
    times[5] AS order_delivered_customer_date,
    times[6] AS order_estimated_delivery_date,
    ints[8] AS order_item_id,
    times[7] AS shipping_limit_date,
    moneys[1] AS price,
    moneys[2] AS freight_value,
    ints[9] AS payment_sequential,
    CASE WHEN src_table = 'order_payments' THEN doc ->> 'payment_type' END AS payment_type,
    ints[10] AS payment_installments,
    moneys[3] AS payment_value,
    CASE src_table
        WHEN 'customers' THEN customer_id
        WHEN 'sellers' THEN seller_id
        WHEN 'products' THEN product_id
        WHEN 'product_category_name_translation' THEN product_category_name
        WHEN 'orders' THEN order_id
        WHEN 'order_items' THEN order_id || '|' || order_item_id
        WHEN 'order_payments' THEN order_id || '|' || payment_sequential
    END AS row_key,
    list_sort(
        [c.name FOR c, i IN int_texts IF c.text IS NOT NULL AND ints[i] IS NULL]
        || [c.name FOR c, i IN money_texts IF c.text IS NOT NULL AND moneys[i] IS NULL]
    ) AS bad_numbers,
    [c.name FOR c, i IN time_texts IF i > 1 AND c.text IS NOT NULL AND times[i] IS NULL]
        AS bad_times,
    row_key IS NOT NULL AND len(bad_numbers) = 0 AS usable,
    struct_pack(
        order_id := order_id,
        customer_id := customer_id,
        order_status := order_status,
        order_purchase_timestamp := order_purchase_timestamp,
        order_approved_at := order_approved_at,
        order_delivered_carrier_date := order_delivered_carrier_date,
        order_delivered_customer_date := order_delivered_customer_date,
        order_estimated_delivery_date := order_estimated_delivery_date
    ) AS order_row,
    struct_concat(order_row, struct_pack(
        order_item_id := order_item_id,
        product_id := product_id,
        seller_id := seller_id,
        shipping_limit_date := shipping_limit_date,
        price := price,
        freight_value := freight_value,
        payment_sequential := payment_sequential,
        payment_type := payment_type,
        payment_installments := payment_installments,
        payment_value := payment_value
    )) AS order_tables_row,
    struct_pack(
        customer_id := customer_id,
        customer_unique_id := customer_unique_id,
        customer_zip_code_prefix := customer_zip_code_prefix,
        customer_city := customer_city,
        customer_state := customer_state,
        seller_id := seller_id,
        seller_zip_code_prefix := seller_zip_code_prefix,
        seller_city := seller_city,
        seller_state := seller_state,
        product_id := product_id,
        product_category_name := product_category_name,
        product_name_lenght := product_name_lenght,
        product_description_lenght := product_description_lenght,
        product_photos_qty := product_photos_qty,
        product_weight_g := product_weight_g,
        product_length_cm := product_length_cm,
        product_height_cm := product_height_cm,
        product_width_cm := product_width_cm,
        product_category_name_english := product_category_name_english,
        order_id := order_id,
        order_status := order_status,
        order_purchase_timestamp := order_purchase_timestamp,
        order_approved_at := order_approved_at,
        order_delivered_carrier_date := order_delivered_carrier_date,
        order_delivered_customer_date := order_delivered_customer_date,
        order_estimated_delivery_date := order_estimated_delivery_date,
        order_item_id := order_item_id,
        shipping_limit_date := shipping_limit_date,
        price := price,
        freight_value := freight_value,
        payment_sequential := payment_sequential,
        payment_type := payment_type,
        payment_installments := payment_installments,
        payment_value := payment_value
    ) AS whole_row
FROM (
    SELECT
        *,
        [{name: c[2], text: CASE WHEN c[1] IN ('', src_table) THEN doc ->> c[2] END} FOR c IN [
            ['', 'dms_commit_ts'],
            ['orders', 'order_purchase_timestamp'],
            ['orders', 'order_approved_at'],
            ['orders', 'order_delivered_carrier_date'],
            ['orders', 'order_delivered_customer_date'],
            ['orders', 'order_estimated_delivery_date'],
            ['order_items', 'shipping_limit_date']
        ]] AS time_texts,
        [{name: c[2], text: CASE WHEN c[1] = src_table THEN doc ->> c[2] END} FOR c IN [
            ['products', 'product_name_lenght'],
            ['products', 'product_description_lenght'],
            ['products', 'product_photos_qty'],
            ['products', 'product_weight_g'],
            ['products', 'product_length_cm'],
            ['products', 'product_height_cm'],
            ['products', 'product_width_cm'],
            ['order_items', 'order_item_id'],
            ['order_payments', 'payment_sequential'],
            ['order_payments', 'payment_installments']
        ]] AS int_texts,
        [{name: c[2], text: CASE WHEN c[1] = src_table THEN doc ->> c[2] END} FOR c IN [
            ['order_items', 'price'],
            ['order_items', 'freight_value'],
            ['order_payments', 'payment_value']
        ]] AS money_texts,
        [CASE
            WHEN regexp_full_match(c.text, '\d{10}|\d{13}|\d{16}')
                THEN make_timestamp(CAST(rpad(c.text, 16, '0') AS BIGINT))
            WHEN c.text NOT LIKE '0000%' AND regexp_full_match(
                c.text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?)?'
            ) THEN TRY_CAST(rtrim(c.text, 'Z') AS TIMESTAMP)
        END FOR c IN time_texts] AS times,
        [CASE WHEN regexp_full_match(c.text, '-?\d+(\.\d+)?')
            THEN TRY_CAST(TRY_CAST(c.text AS DECIMAL(18, 0)) AS INTEGER)
        END FOR c IN int_texts] AS ints,
        [CASE WHEN regexp_full_match(c.text, '-?\d+(\.\d+)?')
            THEN TRY_CAST(TRY_CAST(c.text AS DECIMAL(18, 2)) AS DECIMAL(10, 2))
        END FOR c IN money_texts] AS moneys
    FROM raw_rows
)
