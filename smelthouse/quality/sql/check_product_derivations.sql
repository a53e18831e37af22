-- Raw product versions beside their split key and derived end date.
SELECT
    prd_id,
    prd_key,
    translate(prd_key[:5], '-', '_') AS cat_id,
    prd_key[7:] AS product_number,
    prd_start_dt,
    prd_end_dt,
    lead(prd_start_dt - 1) OVER history AS derived_end_dt,
    prd_end_dt IS DISTINCT FROM derived_end_dt AS end_differs
FROM crm_prd_info
WINDOW history AS (
    PARTITION BY prd_key ORDER BY prd_start_dt, prd_id, prd_nm, prd_cost, prd_line, prd_end_dt
)
