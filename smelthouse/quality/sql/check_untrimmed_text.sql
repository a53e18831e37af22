-- Text that begins or ends with a space separator.
SELECT *
FROM text_of_both_layers
WHERE column_name NOT IN ('cst_marital_status', 'prd_line', 'gen')
    AND regexp_matches(value, '^\p{Zs}|\p{Zs}$')
