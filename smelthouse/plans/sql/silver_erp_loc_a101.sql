-- ERP locations without dashes in their ids, under standard country names.
SELECT translate(cid, '-', '') AS cid, country AS cntry
FROM location_records
