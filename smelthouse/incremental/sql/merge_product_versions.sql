-- The product history derived afresh from the last delivery of each id and the undelivered rest.
WITH delivered AS (
    SELECT DISTINCT ON (prd_id) * EXCLUDE dwh_load_date
    FROM crm_prd_delta
    WHERE prd_id IS NOT NULL
    ORDER BY prd_id, dwh_load_date DESC, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt
),
merged AS (
    SELECT * FROM delivered
    UNION ALL
    SELECT * FROM crm_prd_info ANTI JOIN delivered USING (prd_id)
)
SELECT
    prd_id,
    translate(prd_key[:5], '-', '_') AS cat_id,
    prd_key[7:] AS prd_key,
    prd_nm,
    ifnull(prd_cost, 0) AS prd_cost,
    ifnull(line.meaning, 'n/a') AS prd_line,
    prd_start_dt,
    lead(prd_start_dt - 1) OVER (
        PARTITION BY merged.prd_key
        ORDER BY prd_start_dt, prd_id, prd_nm, merged.prd_cost, merged.prd_line
    ) AS prd_end_dt
FROM merged
LEFT JOIN (
    VALUES ('M', 'Mountain'), ('R', 'Road'), ('S', 'Sport'), ('T', 'Touring')
) AS line (code, meaning)
    ON line.code = upper(regexp_replace(merged.prd_line, '^\p{Zs}+|\p{Zs}+$', '', 'g'))
