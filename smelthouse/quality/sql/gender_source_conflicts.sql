-- Customers per combination of CRM and ERP gender.
SELECT
    cst_gndr AS crm_gender,
    gen AS erp_gender,
    count(DISTINCT cst_id) AS customers,
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
    concat(cst_gndr, gen) IN ('FemaleMale', 'MaleFemale') AS conflict
FROM silver_crm_cust_info
LEFT JOIN silver_erp_cust_az12 ON cid = cst_key
GROUP BY cst_gndr, gen
