-- Employment and wage series ids for every listed county.
WITH requests AS (
    SELECT printf('ENU%05d10010', fips) AS series_id, fips, 'employment' AS measure
    FROM (SELECT DISTINCT fips FROM county_list WHERE fips IS NOT NULL)
    UNION ALL
    SELECT printf('ENU%05d50010', fips), fips, 'wage'
    FROM (SELECT DISTINCT fips FROM county_list WHERE fips IS NOT NULL)
)
SELECT * FROM requests
