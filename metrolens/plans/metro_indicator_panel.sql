-- Both corrected indicators side by side per metro.
WITH s_panel AS (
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
s_sizes AS (
    SELECT CBSA AS CBSACode, max(POPESTIMATE2022) AS POPESTIMATE2022,
           CASE WHEN max(POPESTIMATE2022) < 500000 THEN 'SMALL'
                WHEN max(POPESTIMATE2022) < 1000000 THEN 'MEDIUM'
                ELSE 'LARGE' END AS MetroSize
    FROM cbsa_population
    WHERE LSAD = 'Metropolitan Statistical Area'
    GROUP BY CBSA
),
s_periods AS (
    SELECT state, max(year) AS year
    FROM (SELECT left(geography, 2) AS state, year
          FROM s_panel GROUP BY 1, 2 HAVING count(DISTINCT quarter) = 4)
    GROUP BY state
),
s_vpanel AS (
    SELECT p.* FROM s_panel p
    JOIN s_periods v ON v.state = left(p.geography, 2) AND v.year = p.year
),
s_national AS (
    SELECT year, quarter, firmage_label, education_label, emp
    FROM qwi_national
    QUALIFY row_number() OVER (
        PARTITION BY year, quarter, firmage_label, education_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
s_share_q AS (
    SELECT year, quarter,
           sum(CASE WHEN firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years') THEN emp END)::DOUBLE
             / nullif(sum(CASE WHEN firmage_label = 'All Firm Ages' THEN emp END), 0) AS s
    FROM s_national WHERE education_label = 'All Education Categories'
    GROUP BY year, quarter
),
s_share_y AS (SELECT year, avg(s) AS YF_emp_share FROM s_share_q GROUP BY year),
s_share_trend AS (
    SELECT year, YF_emp_share,
           lag(YF_emp_share) OVER (ORDER BY year) AS lagged_emp_share,
           (YF_emp_share - lag(YF_emp_share) OVER (ORDER BY year))
             / nullif(lag(YF_emp_share) OVER (ORDER BY year), 0) AS trend
    FROM s_share_y
),
s_steps AS (
    SELECT list(struct_pack(year := year, rate := coalesce(trend, 0)::DOUBLE) ORDER BY year) AS s_steps,
           max(year) AS last_year
    FROM s_share_trend
),
s_sums AS (
    SELECT right(p.geography, 5) AS CBSACode, s.MetroSize, p.year,
           coalesce(sum(CASE WHEN firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years') THEN coalesce(emp, 0) END), 0) AS N,
           coalesce(sum(CASE WHEN firmage_label = 'All Firm Ages' THEN coalesce(emp, 0) END), 0) AS D
    FROM s_vpanel p JOIN s_sizes s ON s.CBSACode = right(p.geography, 5)
    WHERE education_label = 'All Education Categories'
    GROUP BY 1, 2, 3
),
s_rows AS (SELECT *, 100.0::DOUBLE * N / nullif(D, 0) AS value FROM s_sums),
s_proj AS (SELECT r.CBSACode, r.MetroSize, r.D, CASE WHEN r.MetroSize <> 'SMALL' AND r.year < t.last_year THEN list_reduce(list_filter(t.s_steps, lambda s: s.year > r.year), lambda acc, s: acc * (1 + s.rate), r.value::DOUBLE) ELSE r.value END AS value FROM s_rows r, s_steps t),
s_merged AS (
    SELECT CBSACode, MetroSize, sum(value * D) / nullif(sum(D), 0) AS YF_Emp_Share
    FROM s_proj GROUP BY CBSACode, MetroSize
),
share_idx AS (SELECT CBSACode, MetroSize, YF_Emp_Share, (YF_Emp_Share - m.mean) / nullif(m.sd, 0) AS zscore
FROM s_merged, (SELECT avg(YF_Emp_Share) AS mean, stddev_samp(YF_Emp_Share) AS sd FROM s_merged) m),
i_panel AS (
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
i_sizes AS (
    SELECT CBSA AS CBSACode, max(POPESTIMATE2022) AS POPESTIMATE2022,
           CASE WHEN max(POPESTIMATE2022) < 500000 THEN 'SMALL'
                WHEN max(POPESTIMATE2022) < 1000000 THEN 'MEDIUM'
                ELSE 'LARGE' END AS MetroSize
    FROM cbsa_population
    WHERE LSAD = 'Metropolitan Statistical Area'
    GROUP BY CBSA
),
i_periods AS (
    SELECT state, max(year) AS year
    FROM (SELECT left(geography, 2) AS state, year
          FROM i_panel GROUP BY 1, 2 HAVING count(DISTINCT quarter) = 4)
    GROUP BY state
),
i_vpanel AS (
    SELECT p.* FROM i_panel p
    JOIN i_periods v ON v.state = left(p.geography, 2) AND v.year = p.year
),
i_national AS (
    SELECT year, quarter, firmage_label, education_label, emp
    FROM qwi_national
    QUALIFY row_number() OVER (
        PARTITION BY year, quarter, firmage_label, education_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
i_int_c AS (
    SELECT year, quarter, firmage_label,
           sum(CASE WHEN education_label = 'Bachelor''s degree or advanced degree' THEN emp END)::DOUBLE
             / nullif(sum(CASE WHEN education_label IN ('Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree') THEN emp END), 0) AS r
    FROM i_national
    WHERE firmage_label <> 'All Firm Ages' AND education_label <> 'All Education Categories'
    GROUP BY year, quarter, firmage_label
),
i_int_y AS (SELECT year, avg(r) AS knowledge_intensity_ratio FROM i_int_c GROUP BY year),
i_int_trend AS (
    SELECT year, knowledge_intensity_ratio,
           lag(knowledge_intensity_ratio) OVER (ORDER BY year) AS lagged_intensity_ratio,
           (knowledge_intensity_ratio - lag(knowledge_intensity_ratio) OVER (ORDER BY year))
             / nullif(lag(knowledge_intensity_ratio) OVER (ORDER BY year), 0) AS trend
    FROM i_int_y
),
i_steps AS (
    SELECT list(struct_pack(year := year, rate := coalesce(trend, 0)::DOUBLE) ORDER BY year) AS i_steps,
           max(year) AS last_year
    FROM i_int_trend
),
i_quarterly AS (
    SELECT right(p.geography, 5) AS CBSACode, p.year, p.quarter,
           coalesce(sum(CASE WHEN education_label = 'Bachelor''s degree or advanced degree' THEN coalesce(emp, 0) END), 0) AS b,
           coalesce(sum(CASE WHEN education_label IN ('Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree') THEN coalesce(emp, 0) END), 0) AS D
    FROM i_vpanel p WHERE firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years')
    GROUP BY 1, 2, 3
),
i_yearly AS (
    SELECT q.CBSACode, s.MetroSize, q.year, 100.0::DOUBLE * avg(b::DOUBLE / nullif(D, 0)) AS value,
           sum(D) AS D
    FROM i_quarterly q JOIN i_sizes s ON s.CBSACode = q.CBSACode
    GROUP BY 1, 2, 3
),
i_proj AS (SELECT r.CBSACode, r.MetroSize, r.D, CASE WHEN r.MetroSize <> 'SMALL' AND r.year < t.last_year THEN list_reduce(list_filter(t.i_steps, lambda s: s.year > r.year), lambda acc, s: acc * (1 + s.rate), r.value::DOUBLE) ELSE r.value END AS value FROM i_yearly r, i_steps t),
i_merged AS (
    SELECT CBSACode, MetroSize, sum(CASE WHEN D <> 0 THEN value * D END) / nullif(sum(D), 0)::DOUBLE AS YF_K_INT
    FROM i_proj GROUP BY CBSACode, MetroSize
),
int_idx AS (SELECT CBSACode, MetroSize, YF_K_INT, (YF_K_INT - m.mean) / nullif(m.sd, 0) AS zscore
FROM i_merged, (SELECT avg(YF_K_INT) AS mean, stddev_samp(YF_K_INT) AS sd FROM i_merged) m)
SELECT coalesce(a.CBSACode, b.CBSACode) AS CBSACode, coalesce(a.MetroSize, b.MetroSize) AS MetroSize,
       a.YF_Emp_Share AS share, a.zscore AS share_z, b.YF_K_INT AS intensity, b.zscore AS intensity_z
FROM share_idx a FULL OUTER JOIN int_idx b ON a.CBSACode = b.CBSACode
