-- Real GDP per worker per metro and year.
WITH robs AS (
    WITH ok AS (
        SELECT request_id, requested_at,
               from_json(body, '{"BEAAPI": {"Results": {"Data": [{"GeoFips": "VARCHAR", "GeoName": "VARCHAR", "TimePeriod": "VARCHAR", "DataValue": "VARCHAR"}]}}}').BEAAPI.Results.Data AS data
        FROM regional_responses
        WHERE http_status = 200 AND json_valid(body)
    ),
    d AS (SELECT request_id, requested_at, unnest(data) AS d FROM ok WHERE data IS NOT NULL)
    SELECT d.GeoFips AS GeoFips, d.GeoName AS GeoName, d.TimePeriod AS TimePeriod, d.DataValue AS DataValue
    FROM d
    QUALIFY row_number() OVER (PARTITION BY d.GeoFips, d.TimePeriod ORDER BY requested_at DESC, request_id DESC) = 1
),
rgrowth AS (
    SELECT GeoFips, year, value,
           (value - lag(value) OVER (PARTITION BY GeoFips ORDER BY year))
             / nullif(lag(value) OVER (PARTITION BY GeoFips ORDER BY year), 0) AS growth
    FROM (SELECT GeoFips, TRY_CAST(TimePeriod AS INTEGER) AS year,
                 TRY_CAST(replace(DataValue, ',', '') AS DOUBLE) AS value FROM robs)
),
panel AS (
    SELECT geography, year, quarter, firmage_label, education_label, emp, file_name, loaded_at
    FROM qwi_extract
    WHERE regexp_full_match(geography, '[0-9]{7}') AND year IS NOT NULL
      AND quarter BETWEEN 1 AND 4
      AND firmage_label IN ('All Firm Ages', '0-1 Years', '2-3 Years', '4-5 Years')
      AND education_label IN ('All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree')
    QUALIFY row_number() OVER (
        PARTITION BY geography, year, quarter, firmage_label, education_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
sizes AS (
    SELECT CBSA AS CBSACode, max(POPESTIMATE2022) AS POPESTIMATE2022,
           CASE WHEN max(POPESTIMATE2022) < 500000 THEN 'SMALL'
                WHEN max(POPESTIMATE2022) < 1000000 THEN 'MEDIUM'
                ELSE 'LARGE' END AS MetroSize
    FROM cbsa_population
    WHERE LSAD = 'Metropolitan Statistical Area'
    GROUP BY CBSA
),
emp AS (
    SELECT right(geography, 5) AS CBSACode, year,
           coalesce(sum(coalesce(emp, 0)), 0)::DOUBLE / count(DISTINCT quarter) AS emp
    FROM panel
    WHERE firmage_label = 'All Firm Ages' AND education_label = 'All Education Categories'
      AND right(geography, 5) IN (SELECT CBSACode FROM sizes)
    GROUP BY 1, 2
)
SELECT e.CBSACode, e.year, g.value AS gdp, e.emp, 1000.0 * g.value / nullif(e.emp, 0) AS gdp_per_worker
FROM rgrowth g JOIN emp e ON e.CBSACode = g.GeoFips AND e.year = g.year
