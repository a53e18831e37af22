-- One row per examined text value of the raw and the cleaned tables.
WITH tables AS (
    SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name,
        ['cst_firstname', 'cst_lastname', 'cst_gndr', 'cst_marital_status'] AS names,
        [cst_firstname, cst_lastname, cst_gndr, cst_marital_status] AS texts
    FROM crm_cust_info
    UNION ALL
    SELECT 'silver', 'crm_cust_info',
        ['cst_firstname', 'cst_lastname', 'cst_gndr', 'cst_marital_status'],
        [cst_firstname, cst_lastname, cst_gndr, cst_marital_status]
    FROM silver_crm_cust_info
    UNION ALL
    SELECT 'bronze', 'crm_prd_info', ['prd_nm', 'prd_line'], [prd_nm, prd_line] FROM crm_prd_info
    UNION ALL
    SELECT 'silver', 'crm_prd_info', ['prd_nm', 'prd_line'], [prd_nm, prd_line]
    FROM silver_crm_prd_info
    UNION ALL
    SELECT 'bronze', 'crm_sales_details', ['sls_ord_num'], [sls_ord_num] FROM crm_sales_details
    UNION ALL
    SELECT 'silver', 'crm_sales_details', ['sls_ord_num'], [sls_ord_num]
    FROM silver_crm_sales_details
    UNION ALL
    SELECT 'bronze', 'erp_cust_az12', ['gen'], [gen] FROM erp_cust_az12
    UNION ALL
    SELECT 'silver', 'erp_cust_az12', ['gen'], [gen] FROM silver_erp_cust_az12
    UNION ALL
    SELECT 'bronze', 'erp_px_cat_g1v2', ['cat', 'subcat'], [cat, subcat] FROM erp_px_cat_g1v2
    UNION ALL
    SELECT 'silver', 'erp_px_cat_g1v2', ['cat', 'subcat'], [cat, subcat]
    FROM silver_erp_px_cat_g1v2
)
SELECT layer, table_name, unnest(names) AS column_name, unnest(texts) AS value
FROM tables
