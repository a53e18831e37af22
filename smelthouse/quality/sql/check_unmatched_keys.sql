-- Keys without a partner, beside the only known key with the same letters and digits.
WITH keys (table_name, column_name, kind, is_known, key_value) AS (
    SELECT 'crm_sales_details', 'sls_prd_key', 'product', false, sls_prd_key
    FROM silver_crm_sales_details
    UNION ALL SELECT 'crm_sales_details', 'sls_cust_id', 'id', false, CAST(sls_cust_id AS TEXT)
    FROM silver_crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', 'cid', 'number', false, cid FROM silver_erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', 'cid', 'number', false, cid FROM silver_erp_loc_a101
    UNION ALL SELECT 'crm_prd_info', 'cat_id', 'category', false, cat_id FROM silver_crm_prd_info
    UNION ALL SELECT '', '', 'product', true, prd_key FROM silver_crm_prd_info
    UNION ALL SELECT '', '', 'id', true, CAST(cst_id AS TEXT) FROM silver_crm_cust_info
    UNION ALL SELECT '', '', 'number', true, cst_key FROM silver_crm_cust_info
    UNION ALL SELECT '', '', 'category', true, id FROM silver_erp_px_cat_g1v2
),
counted AS (
    SELECT
        *,
        count(*) AS row_count,
        regexp_replace(
            translate(
                regexp_replace(key_value, '[^\p{L}\p{N}]', '', 'g'),
                'abcdefghijklmnopqrstuvwxyzıſ',
                'ABCDEFGHIJKLMNOPQRSTUVWXYZIS'
            ),
            '^(NAS)+',
            ''
        ) AS core
    FROM keys
    WHERE key_value IS NOT NULL
    GROUP BY ALL
),
known AS (SELECT * FROM counted WHERE is_known)
SELECT
    used.table_name,
    used.column_name,
    used.key_value,
    used.row_count,
    if(count(known.key_value) = 1, min(known.key_value), NULL) AS suggested_key
FROM (SELECT * FROM counted ANTI JOIN known USING (kind, key_value)) AS used
LEFT JOIN known USING (kind, core)
GROUP BY ALL
