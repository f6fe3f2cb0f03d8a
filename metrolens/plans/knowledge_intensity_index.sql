-- Published knowledge-intensity index: all firm-age rows, projected, truncated, standardised.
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
periods AS (
    SELECT state, max(year) AS year
    FROM (SELECT left(geography, 2) AS state, year
          FROM panel GROUP BY 1, 2 HAVING count(DISTINCT quarter) = 4)
    GROUP BY state
),
vpanel AS (
    SELECT p.* FROM panel p
    JOIN periods v ON v.state = left(p.geography, 2) AND v.year = p.year
),
national AS (
    SELECT year, quarter, firmage_label, education_label, emp
    FROM qwi_national
    QUALIFY row_number() OVER (
        PARTITION BY year, quarter, firmage_label, education_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
int_c AS (
    SELECT year, quarter, firmage_label,
           sum(CASE WHEN education_label = 'Bachelor''s degree or advanced degree' THEN emp END)::DOUBLE
             / nullif(sum(CASE WHEN education_label IN ('Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree') THEN emp END), 0) AS r
    FROM national
    WHERE firmage_label <> 'All Firm Ages' AND education_label <> 'All Education Categories'
    GROUP BY year, quarter, firmage_label
),
int_y AS (SELECT year, avg(r) AS knowledge_intensity_ratio FROM int_c GROUP BY year),
int_trend AS (
    SELECT year, knowledge_intensity_ratio,
           lag(knowledge_intensity_ratio) OVER (ORDER BY year) AS lagged_intensity_ratio,
           (knowledge_intensity_ratio - lag(knowledge_intensity_ratio) OVER (ORDER BY year))
             / nullif(lag(knowledge_intensity_ratio) OVER (ORDER BY year), 0) AS trend
    FROM int_y
),
steps AS (
    SELECT list(struct_pack(year := year, rate := coalesce(trend, 0)::DOUBLE) ORDER BY year) AS steps,
           max(year) AS last_year
    FROM int_trend
),
quarterly AS (
    SELECT right(p.geography, 5) AS CBSACode, p.year, p.quarter,
           coalesce(sum(CASE WHEN education_label = 'Bachelor''s degree or advanced degree' THEN coalesce(emp, 0) END), 0) AS b,
           coalesce(sum(CASE WHEN education_label IN ('Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree') THEN coalesce(emp, 0) END), 0) AS D
    FROM vpanel p 
    GROUP BY 1, 2, 3
),
yearly AS (
    SELECT q.CBSACode, s.MetroSize, q.year, 100.0::DOUBLE * avg(b::DOUBLE / nullif(D, 0)) AS YF_K_INT
    FROM quarterly q JOIN sizes s ON s.CBSACode = q.CBSACode
    GROUP BY 1, 2, 3
),
proj AS (SELECT r.CBSACode, r.MetroSize, CASE WHEN r.MetroSize <> 'SMALL' AND r.year <= t.last_year THEN trunc(round(list_reduce(list_filter(t.steps, lambda s: s.year >= r.year), lambda acc, s: acc * (1 + s.rate), r.YF_K_INT::DOUBLE), 9)) ELSE r.YF_K_INT END AS YF_K_INT FROM yearly r, steps t)
SELECT CBSACode, MetroSize, YF_K_INT, (YF_K_INT - m.mean) / nullif(m.sd, 0) AS zscore
FROM proj, (SELECT avg(YF_K_INT) AS mean, stddev_samp(YF_K_INT) AS sd FROM proj) m
