-- The fields in which the merged customers differ from those of the full extract.
WITH fields AS (
    SELECT
        new.cst_id,
        unnest([
            'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr',
            'cst_create_date'
        ]) AS column_name,
        if(old.cst_id IS NULL, 'insert', 'update') AS change,
        unnest([
            old.cst_key, old.cst_firstname, old.cst_lastname, old.cst_marital_status, old.cst_gndr,
            CAST(old.cst_create_date AS TEXT)
        ]) AS old_value,
        unnest([
            new.cst_key, new.cst_firstname, new.cst_lastname, new.cst_marital_status, new.cst_gndr,
            CAST(new.cst_create_date AS TEXT)
        ]) AS new_value
    FROM merge_silver_customers AS new
    LEFT JOIN silver_crm_cust_info AS old ON old.cst_id = new.cst_id
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
