-- Product versions with split keys, each ending the day before the next one starts.
WITH succeeded AS (
    SELECT *, lead(prd_start_dt) OVER history AS next_start
    FROM crm_prd_info
    WINDOW history AS (
        PARTITION BY prd_key ORDER BY prd_start_dt, prd_id, prd_nm, prd_cost, prd_line
    )
)
SELECT
    prd_id,
    translate(prd_key[:5], '-', '_') AS cat_id,
    prd_key[7:] AS prd_key,
    prd_nm,
    ifnull(prd_cost, 0) AS prd_cost,
    ifnull(line.meaning, 'n/a') AS prd_line,
    prd_start_dt,
    next_start - 1 AS prd_end_dt
FROM succeeded
LEFT JOIN (
    VALUES ('M', 'Mountain'), ('R', 'Road'), ('S', 'Sport'), ('T', 'Touring')
) AS line (code, meaning)
    ON line.code = upper(regexp_replace(succeeded.prd_line, '^\p{Zs}+|\p{Zs}+$', '', 'g'))
