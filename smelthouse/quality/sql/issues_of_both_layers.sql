-- The number of issues per layer, check and examined table.
WITH examined (check_name, table_name) AS (
    VALUES
        ('check_duplicate_ids', 'crm_cust_info'),
        ('check_duplicate_ids', 'crm_prd_info'),
        ('check_untrimmed_text', 'crm_cust_info'),
        ('check_untrimmed_text', 'crm_prd_info'),
        ('check_untrimmed_text', 'crm_sales_details'),
        ('check_untrimmed_text', 'erp_px_cat_g1v2'),
        ('check_product_costs', 'crm_prd_info'),
        ('check_product_date_ranges', 'crm_prd_info'),
        ('check_sales_unknown_products', 'crm_sales_details'),
        ('check_sales_unknown_customers', 'crm_sales_details'),
        ('check_sales_order_dates', 'crm_sales_details'),
        ('check_sales_date_sequence', 'crm_sales_details'),
        ('check_sales_amounts', 'crm_sales_details'),
        ('check_demographics_orphans', 'erp_cust_az12'),
        ('check_birth_dates', 'erp_cust_az12'),
        ('check_location_orphans', 'erp_loc_a101')
),
issues (found_by, found_in_layer, found_in_table) AS (
    SELECT 'check_duplicate_ids', layer, table_name FROM check_duplicate_ids
    UNION ALL SELECT 'check_untrimmed_text', layer, table_name FROM check_untrimmed_text
    UNION ALL SELECT 'check_product_costs', layer, NULL FROM check_product_costs
    UNION ALL SELECT 'check_product_date_ranges', layer, NULL FROM check_product_date_ranges
    UNION ALL SELECT 'check_sales_unknown_products', layer, NULL FROM check_sales_unknown_products
    UNION ALL SELECT 'check_sales_unknown_customers', layer, NULL FROM check_sales_unknown_customers
    UNION ALL SELECT 'check_sales_order_dates', layer, NULL FROM check_sales_order_dates
    UNION ALL SELECT 'check_sales_date_sequence', layer, NULL FROM check_sales_date_sequence
    UNION ALL SELECT 'check_sales_amounts', layer, NULL FROM check_sales_amounts
    UNION ALL SELECT 'check_demographics_orphans', layer, NULL FROM check_demographics_orphans
    UNION ALL SELECT 'check_birth_dates', layer, NULL FROM check_birth_dates
    UNION ALL SELECT 'check_location_orphans', layer, NULL FROM check_location_orphans
)
SELECT layer, check_name, table_name, count(found_by) AS issue_count, issue_count = 0 AS passed
FROM (SELECT unnest(['bronze', 'silver']) AS layer, * FROM examined)
LEFT JOIN issues
    ON found_by = check_name
    AND found_in_layer = layer
    AND coalesce(found_in_table, table_name) = table_name
GROUP BY layer, check_name, table_name
