-- County monthly employment in calendar order, each year's mean over 12 after its December.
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
series AS (SELECT DISTINCT series_id FROM obs WHERE series_id LIKE '%10010'),
spine AS (SELECT series_id, unnest(range(2017, 2024)) AS year FROM series),
sums AS (
    SELECT series_id, year, sum(TRY_CAST(value AS DOUBLE)) AS s,
           count(*) FILTER (WHERE TRY_CAST(value AS DOUBLE) IS NULL) AS bad
    FROM obs WHERE series_id LIKE '%10010' GROUP BY 1, 2
),
annual AS (
    SELECT sp.series_id, sp.year,
           CASE WHEN coalesce(bad, 0) > 0 THEN NULL ELSE coalesce(s, 0.0) / 12.0 END AS annual
    FROM spine sp LEFT JOIN sums USING (series_id, year)
),
labelled AS (SELECT series_id, year::VARCHAR || '-' || period_name AS label, value FROM obs WHERE series_id LIKE '%10010')
SELECT o.series_id,
       coalesce(sum(CASE WHEN o.label = '2017-January' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-January' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-January",
       coalesce(sum(CASE WHEN o.label = '2017-February' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-February' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-February",
       coalesce(sum(CASE WHEN o.label = '2017-March' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-March' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-March",
       coalesce(sum(CASE WHEN o.label = '2017-April' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-April' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-April",
       coalesce(sum(CASE WHEN o.label = '2017-May' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-May' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-May",
       coalesce(sum(CASE WHEN o.label = '2017-June' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-June' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-June",
       coalesce(sum(CASE WHEN o.label = '2017-July' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-July' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-July",
       coalesce(sum(CASE WHEN o.label = '2017-August' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-August' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-August",
       coalesce(sum(CASE WHEN o.label = '2017-September' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-September' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-September",
       coalesce(sum(CASE WHEN o.label = '2017-October' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-October' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-October",
       coalesce(sum(CASE WHEN o.label = '2017-November' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-November' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-November",
       coalesce(sum(CASE WHEN o.label = '2017-December' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2017-December' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2017-December",
       any_value(a2017.annual) AS "2017-Annual",
       coalesce(sum(CASE WHEN o.label = '2018-January' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-January' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-January",
       coalesce(sum(CASE WHEN o.label = '2018-February' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-February' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-February",
       coalesce(sum(CASE WHEN o.label = '2018-March' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-March' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-March",
       coalesce(sum(CASE WHEN o.label = '2018-April' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-April' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-April",
       coalesce(sum(CASE WHEN o.label = '2018-May' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-May' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-May",
       coalesce(sum(CASE WHEN o.label = '2018-June' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-June' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-June",
       coalesce(sum(CASE WHEN o.label = '2018-July' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-July' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-July",
       coalesce(sum(CASE WHEN o.label = '2018-August' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-August' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-August",
       coalesce(sum(CASE WHEN o.label = '2018-September' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-September' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-September",
       coalesce(sum(CASE WHEN o.label = '2018-October' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-October' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-October",
       coalesce(sum(CASE WHEN o.label = '2018-November' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-November' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-November",
       coalesce(sum(CASE WHEN o.label = '2018-December' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2018-December' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2018-December",
       any_value(a2018.annual) AS "2018-Annual",
       coalesce(sum(CASE WHEN o.label = '2019-January' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-January' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-January",
       coalesce(sum(CASE WHEN o.label = '2019-February' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-February' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-February",
       coalesce(sum(CASE WHEN o.label = '2019-March' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-March' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-March",
       coalesce(sum(CASE WHEN o.label = '2019-April' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-April' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-April",
       coalesce(sum(CASE WHEN o.label = '2019-May' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-May' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-May",
       coalesce(sum(CASE WHEN o.label = '2019-June' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-June' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-June",
       coalesce(sum(CASE WHEN o.label = '2019-July' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-July' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-July",
       coalesce(sum(CASE WHEN o.label = '2019-August' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-August' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-August",
       coalesce(sum(CASE WHEN o.label = '2019-September' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-September' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-September",
       coalesce(sum(CASE WHEN o.label = '2019-October' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-October' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-October",
       coalesce(sum(CASE WHEN o.label = '2019-November' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-November' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-November",
       coalesce(sum(CASE WHEN o.label = '2019-December' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2019-December' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2019-December",
       any_value(a2019.annual) AS "2019-Annual",
       coalesce(sum(CASE WHEN o.label = '2020-January' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-January' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-January",
       coalesce(sum(CASE WHEN o.label = '2020-February' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-February' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-February",
       coalesce(sum(CASE WHEN o.label = '2020-March' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-March' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-March",
       coalesce(sum(CASE WHEN o.label = '2020-April' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-April' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-April",
       coalesce(sum(CASE WHEN o.label = '2020-May' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-May' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-May",
       coalesce(sum(CASE WHEN o.label = '2020-June' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-June' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-June",
       coalesce(sum(CASE WHEN o.label = '2020-July' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-July' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-July",
       coalesce(sum(CASE WHEN o.label = '2020-August' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-August' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-August",
       coalesce(sum(CASE WHEN o.label = '2020-September' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-September' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-September",
       coalesce(sum(CASE WHEN o.label = '2020-October' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-October' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-October",
       coalesce(sum(CASE WHEN o.label = '2020-November' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-November' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-November",
       coalesce(sum(CASE WHEN o.label = '2020-December' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2020-December' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2020-December",
       any_value(a2020.annual) AS "2020-Annual",
       coalesce(sum(CASE WHEN o.label = '2021-January' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-January' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-January",
       coalesce(sum(CASE WHEN o.label = '2021-February' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-February' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-February",
       coalesce(sum(CASE WHEN o.label = '2021-March' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-March' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-March",
       coalesce(sum(CASE WHEN o.label = '2021-April' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-April' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-April",
       coalesce(sum(CASE WHEN o.label = '2021-May' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-May' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-May",
       coalesce(sum(CASE WHEN o.label = '2021-June' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-June' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-June",
       coalesce(sum(CASE WHEN o.label = '2021-July' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-July' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-July",
       coalesce(sum(CASE WHEN o.label = '2021-August' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-August' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-August",
       coalesce(sum(CASE WHEN o.label = '2021-September' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-September' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-September",
       coalesce(sum(CASE WHEN o.label = '2021-October' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-October' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-October",
       coalesce(sum(CASE WHEN o.label = '2021-November' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-November' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-November",
       coalesce(sum(CASE WHEN o.label = '2021-December' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2021-December' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2021-December",
       any_value(a2021.annual) AS "2021-Annual",
       coalesce(sum(CASE WHEN o.label = '2022-January' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-January' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-January",
       coalesce(sum(CASE WHEN o.label = '2022-February' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-February' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-February",
       coalesce(sum(CASE WHEN o.label = '2022-March' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-March' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-March",
       coalesce(sum(CASE WHEN o.label = '2022-April' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-April' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-April",
       coalesce(sum(CASE WHEN o.label = '2022-May' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-May' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-May",
       coalesce(sum(CASE WHEN o.label = '2022-June' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-June' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-June",
       coalesce(sum(CASE WHEN o.label = '2022-July' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-July' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-July",
       coalesce(sum(CASE WHEN o.label = '2022-August' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-August' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-August",
       coalesce(sum(CASE WHEN o.label = '2022-September' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-September' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-September",
       coalesce(sum(CASE WHEN o.label = '2022-October' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-October' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-October",
       coalesce(sum(CASE WHEN o.label = '2022-November' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-November' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-November",
       coalesce(sum(CASE WHEN o.label = '2022-December' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2022-December' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2022-December",
       any_value(a2022.annual) AS "2022-Annual",
       coalesce(sum(CASE WHEN o.label = '2023-January' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-January' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-January",
       coalesce(sum(CASE WHEN o.label = '2023-February' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-February' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-February",
       coalesce(sum(CASE WHEN o.label = '2023-March' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-March' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-March",
       coalesce(sum(CASE WHEN o.label = '2023-April' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-April' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-April",
       coalesce(sum(CASE WHEN o.label = '2023-May' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-May' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-May",
       coalesce(sum(CASE WHEN o.label = '2023-June' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-June' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-June",
       coalesce(sum(CASE WHEN o.label = '2023-July' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-July' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-July",
       coalesce(sum(CASE WHEN o.label = '2023-August' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-August' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-August",
       coalesce(sum(CASE WHEN o.label = '2023-September' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-September' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-September",
       coalesce(sum(CASE WHEN o.label = '2023-October' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-October' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-October",
       coalesce(sum(CASE WHEN o.label = '2023-November' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-November' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-November",
       coalesce(sum(CASE WHEN o.label = '2023-December' THEN TRY_CAST(o.value AS DOUBLE) END),
                CASE WHEN count(CASE WHEN o.label = '2023-December' THEN o.value END) > 0 THEN NULL ELSE 0.0 END) AS "2023-December"
FROM labelled o
LEFT JOIN annual a2017 ON a2017.series_id = o.series_id AND a2017.year = 2017
LEFT JOIN annual a2018 ON a2018.series_id = o.series_id AND a2018.year = 2018
LEFT JOIN annual a2019 ON a2019.series_id = o.series_id AND a2019.year = 2019
LEFT JOIN annual a2020 ON a2020.series_id = o.series_id AND a2020.year = 2020
LEFT JOIN annual a2021 ON a2021.series_id = o.series_id AND a2021.year = 2021
LEFT JOIN annual a2022 ON a2022.series_id = o.series_id AND a2022.year = 2022
GROUP BY o.series_id
