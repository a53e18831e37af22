-- ERP locations with the standard country name beside the raw spelling.
SELECT cid, cntry AS raw_country, coalesce(known.name, cntry, 'n/a') AS country
FROM erp_loc_a101
LEFT JOIN (
    VALUES ('DE', 'Germany'), ('US', 'United States'), ('USA', 'United States'), ('', 'n/a')
) AS known (code, name)
    ON known.code = regexp_replace(cntry, '^\p{Zs}+|\p{Zs}+$', '', 'g')
