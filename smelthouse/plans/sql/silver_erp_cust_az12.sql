-- ERP demographics without the id prefix and without birth dates after the run date.
SELECT
    regexp_replace(cid, '^NAS', '') AS cid,
    if(bdate <= DATE '2025-04-01', bdate, NULL) AS bdate,
    coalesce(gender.meaning, 'n/a') AS gen
FROM erp_cust_az12
LEFT JOIN (
    VALUES ('F', 'Female'), ('FEMALE', 'Female'), ('M', 'Male'), ('MALE', 'Male')
) AS gender (code, meaning)
    ON gender.code = upper(regexp_replace(erp_cust_az12.gen, '^\p{Zs}+|\p{Zs}+$', '', 'g'))
