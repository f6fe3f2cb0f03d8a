-- Yearly real GDP growth per metro.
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
)
SELECT * FROM rgrowth
