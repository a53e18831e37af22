-- ERP categories with a boolean maintenance flag.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(maintenance, '(?i)\p{Zs}*(yes|y|true|t|1)\p{Zs}*') THEN true
        WHEN regexp_full_match(maintenance, '(?i)\p{Zs}*(no|n|false|f|0)\p{Zs}*') THEN false
    END AS maintenance
)
FROM erp_px_cat_g1v2
