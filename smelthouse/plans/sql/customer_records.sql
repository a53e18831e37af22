-- Every CRM customer record with an id, cleaned, beside the raw values that decide between records.
WITH records AS (
    SELECT *, CAST(NULL AS TIMESTAMP) AS dwh_load_date FROM crm_cust_info
    UNION ALL BY NAME
    SELECT * FROM crm_cust_delta
)
SELECT
    cst_id,
    cst_key,
    regexp_replace(records.cst_firstname, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS cst_firstname,
    regexp_replace(records.cst_lastname, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS cst_lastname,
    coalesce(marital.meaning, 'n/a') AS cst_marital_status,
    coalesce(gender.meaning, 'n/a') AS cst_gndr,
    cst_create_date,
    dwh_load_date,
    row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_key, records.cst_firstname, records.cst_lastname,
            records.cst_marital_status, records.cst_gndr
    ) AS raw_order
FROM records
LEFT JOIN (VALUES ('S', 'Single'), ('M', 'Married')) AS marital (code, meaning)
    ON marital.code = upper(regexp_replace(records.cst_marital_status, '^\p{Zs}+|\p{Zs}+$', '', 'g'))
LEFT JOIN (VALUES ('F', 'Female'), ('M', 'Male')) AS gender (code, meaning)
    ON gender.code = upper(regexp_replace(records.cst_gndr, '^\p{Zs}+|\p{Zs}+$', '', 'g'))
WHERE cst_id IS NOT NULL
