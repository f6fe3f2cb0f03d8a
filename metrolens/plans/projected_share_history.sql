-- Every metro-year share projected as the published index does.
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
national AS (
    SELECT year, quarter, firmage_label, education_label, emp
    FROM qwi_national
    QUALIFY row_number() OVER (
        PARTITION BY year, quarter, firmage_label, education_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
share_q AS (
    SELECT year, quarter,
           sum(CASE WHEN firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years') THEN emp END)::DOUBLE
             / nullif(sum(CASE WHEN firmage_label = 'All Firm Ages' THEN emp END), 0) AS s
    FROM national WHERE education_label = 'All Education Categories'
    GROUP BY year, quarter
),
share_y AS (SELECT year, avg(s) AS YF_emp_share FROM share_q GROUP BY year),
share_trend AS (
    SELECT year, YF_emp_share,
           lag(YF_emp_share) OVER (ORDER BY year) AS lagged_emp_share,
           (YF_emp_share - lag(YF_emp_share) OVER (ORDER BY year))
             / nullif(lag(YF_emp_share) OVER (ORDER BY year), 0) AS trend
    FROM share_y
),
steps AS (
    SELECT list(struct_pack(year := year, rate := coalesce(trend, 0)::DOUBLE) ORDER BY year) AS steps,
           max(year) AS last_year
    FROM share_trend
)
SELECT r.CBSACode, r.year, r.MetroSize, CASE WHEN r.MetroSize <> 'SMALL' AND r.year <= t.last_year THEN trunc(round(list_reduce(list_filter(t.steps, lambda s: s.year >= r.year), lambda acc, s: acc * (1 + s.rate), r.YF_Emp_Share::DOUBLE), 9)) ELSE r.YF_Emp_Share END AS projected, CASE WHEN r.MetroSize <> 'SMALL' AND r.year <= t.last_year THEN t.last_year ELSE r.year END AS target_year
FROM shares r, steps t
