-- Growth of each county's yearly wage total, 2018 to 2022.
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
series AS (SELECT DISTINCT series_id FROM obs WHERE series_id LIKE '%50010'),
spine AS (SELECT series_id, unnest(range(2017, 2023)) AS year FROM series),
sums AS (
    SELECT series_id, year, sum(TRY_CAST(value AS DOUBLE)) AS s,
           count(*) FILTER (WHERE TRY_CAST(value AS DOUBLE) IS NULL) AS bad
    FROM obs WHERE series_id LIKE '%50010' GROUP BY 1, 2
),
annual AS (
    SELECT sp.series_id, sp.year,
           CASE WHEN coalesce(bad, 0) > 0 THEN NULL ELSE coalesce(s, 0)::DOUBLE END AS annual
    FROM spine sp LEFT JOIN sums USING (series_id, year)
),
lagged AS (SELECT *, lag(annual) OVER (PARTITION BY series_id ORDER BY year) AS prev FROM annual)
SELECT series_id, TRY_CAST(substr(series_id, 4, 5) AS INTEGER) AS fips, year,
       (annual - prev) / nullif(prev, 0) AS growth
FROM lagged WHERE year > 2017
