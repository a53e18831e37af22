-- The number of issues per check and examined table in bronze.
SELECT * EXCLUDE layer FROM issues_of_both_layers WHERE layer = 'bronze'
