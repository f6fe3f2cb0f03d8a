-- Annual summaries of every labor series.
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
)
SELECT series_id, year, count(*) AS periods, count(TRY_CAST(value AS DOUBLE)) AS numeric,
       CASE WHEN count(TRY_CAST(value AS DOUBLE)) = count(*) THEN sum(TRY_CAST(value AS DOUBLE)) END AS total,
       CASE WHEN series_id LIKE '%10010' AND count(TRY_CAST(value AS DOUBLE)) = count(*)
            THEN sum(TRY_CAST(value AS DOUBLE)) / 12 END AS mean12,
       avg(TRY_CAST(value AS DOUBLE)) AS observed_mean
FROM obs GROUP BY series_id, year
