-- For each customer id, all ids that it reaches through shared customer numbers.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.cst_id AS origin, b.cst_id AS target
    FROM crm_cust_info AS a JOIN crm_cust_info AS b USING (cst_key)
    WHERE cst_key != '' AND a.cst_id != b.cst_id
),
reached (cst_id, other) AS (
    SELECT cst_id, cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION
    SELECT cst_id, target FROM reached JOIN links ON origin = other
)
SELECT cst_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached
GROUP BY ALL
