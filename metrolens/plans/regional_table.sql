-- Metro-by-year GDP table, values as published text.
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
)
SELECT GeoFips, GeoName,
       max(CASE WHEN TimePeriod = '2017' THEN DataValue END) AS "2017",
       max(CASE WHEN TimePeriod = '2018' THEN DataValue END) AS "2018",
       max(CASE WHEN TimePeriod = '2019' THEN DataValue END) AS "2019",
       max(CASE WHEN TimePeriod = '2020' THEN DataValue END) AS "2020",
       max(CASE WHEN TimePeriod = '2021' THEN DataValue END) AS "2021",
       max(CASE WHEN TimePeriod = '2022' THEN DataValue END) AS "2022"
FROM robs WHERE TimePeriod IN ('2017', '2018', '2019', '2020', '2021', '2022')
GROUP BY GeoFips, GeoName
