-- Employment growth of areas with the boundaries of each year and with the newest ones.
WITH obs AS (
    WITH ok AS (
        SELECT request_id, requested_at,
               from_json(body, '{"Results": {"series": [{"seriesID": "VARCHAR", "data": [{"year": "VARCHAR", "period": "VARCHAR", "periodName": "VARCHAR", "value": "VARCHAR"}]}]}}') AS j
        FROM labor_responses
        WHERE json_valid(body) AND json_extract_string(body, '$.status') = 'REQUEST_SUCCEEDED'
    ),
    s AS (SELECT request_id, requested_at, unnest(j.Results.series) AS s FROM ok),
    d AS (SELECT request_id, requested_at, s.seriesID AS series_id, unnest(s.data) AS d FROM s)
    SELECT series_id, TRY_CAST(d.year AS INTEGER) AS year, d.period AS period,
           d.periodName AS period_name, d.value AS value, request_id
    FROM d
    QUALIFY row_number() OVER (PARTITION BY series_id, TRY_CAST(d.year AS INTEGER), d.period
                               ORDER BY requested_at DESC, request_id DESC) = 1
),
employment AS (
    SELECT substr(series_id, 4, 5) AS county, year, sum(TRY_CAST(value AS DOUBLE)) / 12 AS emp
    FROM obs WHERE series_id LIKE 'ENU_____10010'
    GROUP BY series_id, year HAVING count(TRY_CAST(value AS DOUBLE)) = count(*)
),
known AS (
    SELECT b.county, b.year, a.emp AS before, b.emp AS now
    FROM employment a JOIN employment b ON a.county = b.county AND b.year = a.year + 1
),
sides AS (
    SELECT y.year, s.side, (SELECT max(delineation) FROM area_counties WHERE delineation <= y.year - s.back) AS drawn
    FROM range(2018, 2023) y(year), (VALUES ('now', 0), ('before', 1), ('fixed', -9999)) s(side, back)
),
members AS (
    SELECT DISTINCT c.cbsa, c.county, s.year, s.side
    FROM sides s JOIN area_counties c ON c.delineation = s.drawn
),
counts AS (
    SELECT cbsa, year, count(*) FILTER (sides = ['now'] OR sides = ['fixed', 'now']) AS joined,
           count(*) FILTER (sides = ['before'] OR sides = ['before', 'fixed']) AS departed
    FROM (SELECT cbsa, county, year, list_sort(list(side)) AS sides FROM members GROUP BY ALL) GROUP BY ALL
),
sums AS (
    SELECT cbsa, year, sum(k.now) FILTER (side = 'now') / nullif(sum(k.before) FILTER (side = 'before'), 0) - 1 AS reported,
           sum(k.now) FILTER (side = 'fixed') / nullif(sum(k.before) FILTER (side = 'fixed'), 0) - 1 AS fixed
    FROM members JOIN known k USING (county, year) GROUP BY ALL
)
SELECT a.cbsa, y.year::INTEGER AS year, coalesce(joined, 0) AS joined, coalesce(departed, 0) AS departed,
       round(reported, 9) AS reported_growth, round(fixed, 9) AS fixed_growth, round(reported - fixed, 9) AS boundary_effect
FROM (SELECT DISTINCT cbsa FROM area_counties) a CROSS JOIN range(2018, 2023) y(year)
LEFT JOIN counts c ON c.cbsa = a.cbsa AND c.year = y.year
LEFT JOIN sums s ON s.cbsa = a.cbsa AND s.year = y.year
