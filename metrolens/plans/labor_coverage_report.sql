-- Per requested labor series: data returned, unusable values, failed requests.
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
requests AS (
    SELECT printf('ENU%05d10010', fips) AS series_id, fips, 'employment' AS measure
    FROM (SELECT DISTINCT fips FROM county_list WHERE fips IS NOT NULL)
    UNION ALL
    SELECT printf('ENU%05d50010', fips), fips, 'wage'
    FROM (SELECT DISTINCT fips FROM county_list WHERE fips IS NOT NULL)
),
got AS (SELECT series_id, count(*) AS observations,
               count(*) FILTER (WHERE TRY_CAST(value AS DOUBLE) IS NULL) AS unusable
        FROM obs GROUP BY series_id),
failed AS (
    SELECT series_id, count(DISTINCT request_id) AS failed_requests
    FROM (SELECT request_id, unnest(series_ids) AS series_id FROM labor_responses
          WHERE NOT coalesce(json_valid(body) AND json_extract_string(body, '$.status') = 'REQUEST_SUCCEEDED', false))
    GROUP BY series_id
)
SELECT r.series_id, r.measure, coalesce(g.observations, 0) AS observations,
       coalesce(g.unusable, 0) AS unusable, coalesce(g.observations, 0) > 0 AS has_data,
       coalesce(f.failed_requests, 0) AS failed_requests
FROM requests r LEFT JOIN got g USING (series_id) LEFT JOIN failed f USING (series_id)
