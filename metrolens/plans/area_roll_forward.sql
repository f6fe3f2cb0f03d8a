-- Last observed metro share before 2023 compounded by the area's own percent rates.
WITH panel AS (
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
history AS (
    SELECT right(p.geography, 5) AS CBSACode, p.year, s.MetroSize,
           coalesce(sum(CASE WHEN firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years') THEN coalesce(emp, 0) END), 0)::BIGINT AS young_emp,
           coalesce(sum(CASE WHEN firmage_label = 'All Firm Ages' THEN coalesce(emp, 0) END), 0)::BIGINT AS all_emp,
           count(DISTINCT quarter)::INTEGER AS quarters
    FROM panel p JOIN sizes s ON s.CBSACode = right(p.geography, 5)
    GROUP BY 1, 2, 3
),
shares AS (
    SELECT CBSACode, year, MetroSize, young_emp, all_emp,
           100.0::DOUBLE * young_emp / nullif(all_emp, 0) AS YF_Emp_Share, quarters
    FROM history
),
prior AS (
    SELECT CBSACode, arg_max(year, year) AS prior_year, arg_max(YF_Emp_Share, year) AS prior_value
    FROM shares WHERE YF_Emp_Share IS NOT NULL AND year < 2023 GROUP BY CBSACode
),
rates AS (
    SELECT area, list(struct_pack(year := year, pct := coalesce(pct, 0)) ORDER BY year) AS rates
    FROM (UNPIVOT (SELECT area, rate_2017 AS "2017", rate_2018 AS "2018", rate_2019 AS "2019",
                          rate_2020 AS "2020", rate_2021 AS "2021", rate_2022 AS "2022", rate_2023 AS "2023"
                   FROM area_trend_rates)
          ON "2017", "2018", "2019", "2020", "2021", "2022", "2023" INTO NAME yname VALUE pct)
         , LATERAL (SELECT yname::INTEGER AS year)
    GROUP BY area
)
SELECT p.CBSACode, p.prior_year, p.prior_value,
       coalesce(list_reduce(list_filter(r.rates, lambda x: x.year > p.prior_year AND x.year <= 2023),
                            lambda acc, x: acc * (1 + x.pct / 100.0), p.prior_value), p.prior_value) AS value
FROM prior p LEFT JOIN rates r ON r.area = p.CBSACode
