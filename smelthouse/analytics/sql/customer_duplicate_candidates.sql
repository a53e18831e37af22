-- All pairs with the same birth date whose names are equal or one code point apart.
WITH people AS (
    SELECT DISTINCT cst_id, bdate, lower(cst_firstname || ' ' || cst_lastname) AS name
    FROM silver_crm_cust_info
    JOIN silver_erp_cust_az12 ON cid = cst_key
    WHERE cst_firstname != '' AND cst_lastname != ''
),
pairs AS (
    SELECT a.cst_id AS cst_id_a, b.cst_id AS cst_id_b, bdate, a.name AS x, b.name AS y
    FROM people AS a JOIN people AS b USING (bdate)
    WHERE a.cst_id < b.cst_id AND abs(length(a.name) - length(b.name)) <= 1
)
SELECT cst_id_a, cst_id_b, min(bdate) AS birth_date, if(x = y, 0, 1) AS distance
FROM (SELECT *, unnest(range(length(x) + 1)) AS same FROM pairs)
WHERE left(x, same) = left(y, same) AND (
    substr(x, same + 2) IN (substr(y, same + 1), substr(y, same + 2))
    OR substr(x, same + 1) = substr(y, same + 2)
)
GROUP BY cst_id_a, cst_id_b, distance
