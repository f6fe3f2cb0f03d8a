-- Young-firm share index with total rows only, exclusive untruncated projection, vintages merged.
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
),
sums AS (
    SELECT right(p.geography, 5) AS CBSACode, s.MetroSize, p.year,
           coalesce(sum(CASE WHEN firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years') THEN coalesce(emp, 0) END), 0) AS N,
           coalesce(sum(CASE WHEN firmage_label = 'All Firm Ages' THEN coalesce(emp, 0) END), 0) AS D
    FROM vpanel p JOIN sizes s ON s.CBSACode = right(p.geography, 5)
    WHERE education_label = 'All Education Categories'
    GROUP BY 1, 2, 3
),
rows AS (SELECT *, 100.0::DOUBLE * N / nullif(D, 0) AS value FROM sums),
proj AS (SELECT r.CBSACode, r.MetroSize, r.D, CASE WHEN r.MetroSize <> 'SMALL' AND r.year < t.last_year THEN list_reduce(list_filter(t.steps, lambda s: s.year > r.year), lambda acc, s: acc * (1 + s.rate), r.value::DOUBLE) ELSE r.value END AS value FROM rows r, steps t),
merged AS (
    SELECT CBSACode, MetroSize, sum(value * D) / nullif(sum(D), 0) AS YF_Emp_Share
    FROM proj GROUP BY CBSACode, MetroSize
)
SELECT CBSACode, MetroSize, YF_Emp_Share, (YF_Emp_Share - m.mean) / nullif(m.sd, 0) AS zscore
FROM merged, (SELECT avg(YF_Emp_Share) AS mean, stddev_samp(YF_Emp_Share) AS sd FROM merged) m
