-- Each raw spelling of a country beside its standard name.
SELECT raw_country, country, count(*) AS row_count
FROM location_records
GROUP BY ALL
ORDER BY country
