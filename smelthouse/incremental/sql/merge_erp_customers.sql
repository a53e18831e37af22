-- The customer dimension after the last landed ERP line of each customer has replaced their rows.
WITH complete_files AS (
    SELECT file_path
    FROM landed_headers
    JOIN source_columns USING (source_table, column_name)
    GROUP BY file_path, source_table
    HAVING count(DISTINCT column_name) = if(source_table = 'erp_cust_az12', 3, 2)
),
last_lines AS (
    SELECT DISTINCT ON (source_table, cid)
        source_table,
        if(source_table = 'erp_cust_az12',
            regexp_replace(value_of['cid'], '^NAS', ''), translate(value_of['cid'], '-', '')) AS cid,
        regexp_replace(coalesce(value_of['gen'], value_of['cntry']), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS code,
        try_cast(value_of['bdate'] AS DATE) AS born,
        value_of['cntry'] AS raw_country
    FROM landed_verdicts
    SEMI JOIN complete_files USING (file_path)
    WHERE reason IS NULL AND NOT is_empty AND value_of['cid'] IS NOT NULL
    ORDER BY source_table, cid, file_path DESC, line_no DESC
),
landed_demographics AS (
    SELECT cid, if(born <= DATE '2025-04-01', born, NULL), coalesce(
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(code)], 'n/a')
    FROM last_lines WHERE source_table = 'erp_cust_az12'
),
landed_locations AS (
    SELECT cid, coalesce(
        MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States', '': 'n/a'}[code],
        raw_country, 'n/a')
    FROM last_lines WHERE source_table = 'erp_loc_a101'
),
rebuilt AS (
    SELECT
        cst_id, cntry, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS sex, bdate,
        row_number() OVER (PARTITION BY cst_id ORDER BY cntry, sex, bdate) AS turn
    FROM silver_crm_cust_info
    LEFT JOIN (
        SELECT * FROM silver_erp_cust_az12 ANTI JOIN landed_demographics USING (cid)
        UNION ALL SELECT * FROM landed_demographics
    ) AS demographics ON demographics.cid = cst_key
    LEFT JOIN (
        SELECT * FROM silver_erp_loc_a101 ANTI JOIN landed_locations USING (cid)
        UNION ALL SELECT * FROM landed_locations
    ) AS locations ON locations.cid = cst_key
),
issued AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_key) AS turn
    FROM gold_dim_customers
)
SELECT
    issued.* EXCLUDE turn REPLACE (
        if(cst_id IS NULL, country, cntry) AS country,
        coalesce(sex, gender) AS gender,
        if(cst_id IS NULL, birth_date, bdate) AS birth_date
    ),
    CASE
        WHEN cst_id IS NULL THEN 'retired'
        WHEN (country, gender, birth_date) IS DISTINCT FROM (cntry, sex, bdate) THEN 'updated'
        ELSE 'kept'
    END AS status
FROM issued
LEFT JOIN rebuilt ON cst_id = customer_id AND rebuilt.turn = issued.turn
