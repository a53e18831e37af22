-- One numbered row per customer and combination of matching ERP rows.
WITH merged (
    customer_id, customer_number, first_name, last_name, country, marital_status, gender,
    birth_date, create_date
) AS (
    SELECT
        cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a'), bdate, cst_create_date
    FROM silver_crm_cust_info
    LEFT JOIN silver_erp_cust_az12 AS demographics ON demographics.cid = cst_key
    LEFT JOIN silver_erp_loc_a101 AS locations ON locations.cid = cst_key
)
SELECT row_number() OVER (ORDER BY customer_id, country, gender, birth_date) AS customer_key, *
FROM merged
