-- Pooled young-firm share of every metro state part at its state's vintage year.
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
)
SELECT right(p.geography, 5) AS CBSACode, p.geography, p.year AS vintage, s.MetroSize,
       coalesce(sum(CASE WHEN firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years') THEN coalesce(emp, 0) END), 0)::BIGINT AS young_emp,
       coalesce(sum(CASE WHEN firmage_label = 'All Firm Ages' THEN coalesce(emp, 0) END), 0)::BIGINT AS all_emp,
       100.0::DOUBLE * coalesce(sum(CASE WHEN firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years') THEN coalesce(emp, 0) END), 0)
         / nullif(coalesce(sum(CASE WHEN firmage_label = 'All Firm Ages' THEN coalesce(emp, 0) END), 0), 0) AS YF_Emp_Share
FROM vpanel p JOIN sizes s ON s.CBSACode = right(p.geography, 5)
GROUP BY 1, 2, 3, 4
