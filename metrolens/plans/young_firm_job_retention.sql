-- Jobs that new firms keep two and four years later, per metro and in the nation.
WITH panel AS (
    SELECT geography, year, quarter, firmage_label, emp
    FROM qwi_extract
    WHERE regexp_full_match(geography, '[0-9]{7}') AND year IS NOT NULL
      AND quarter BETWEEN 1 AND 4
      AND firmage_label IN ('All Firm Ages', '0-1 Years', '2-3 Years', '4-5 Years')
      AND education_label = 'All Education Categories'
    QUALIFY row_number() OVER (
        PARTITION BY geography, year, quarter, firmage_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
sizes AS (
    SELECT CBSA AS CBSACode,
           CASE WHEN max(POPESTIMATE2022) < 500000 THEN 'SMALL'
                WHEN max(POPESTIMATE2022) < 1000000 THEN 'MEDIUM'
                ELSE 'LARGE' END AS MetroSize
    FROM cbsa_population
    WHERE LSAD = 'Metropolitan Statistical Area'
    GROUP BY CBSA
),
national AS (
    SELECT 'US' AS geography, year, quarter, firmage_label, emp
    FROM qwi_national
    WHERE education_label = 'All Education Categories'
    QUALIFY row_number() OVER (PARTITION BY year, quarter, firmage_label ORDER BY loaded_at DESC, file_name DESC) = 1
),
jobs AS (
    SELECT geography, firmage_label, year, sum(emp) / 4.0 AS jobs
    FROM (SELECT geography, year, quarter, firmage_label, emp FROM panel UNION ALL SELECT * FROM national)
    GROUP BY ALL HAVING count(emp) = 4
),
pairs AS (
    SELECT a.geography[-5:] AS area, a.year, b.year - a.year AS years, sum(b.jobs)::DOUBLE / nullif(sum(a.jobs)::DOUBLE, 0) AS kept
    FROM jobs a JOIN jobs b ON a.geography = b.geography AND a.firmage_label = '0-1 Years'
         AND (b.firmage_label, b.year - a.year) IN (('2-3 Years', 2), ('4-5 Years', 4))
    GROUP BY ALL
),
wide AS (
    SELECT area, year, max(kept) FILTER (years = 2) AS retained_2, max(kept) FILTER (years = 4) AS retained_4
    FROM pairs GROUP BY ALL
)
SELECT m.area AS CBSACode, m.year, m.retained_2, m.retained_4, n.retained_2 AS nation_2, n.retained_4 AS nation_4
FROM wide m JOIN sizes ON CBSACode = m.area LEFT JOIN wide n ON n.area = 'US' AND n.year = m.year
WHERE m.retained_2 IS NOT NULL OR m.retained_4 IS NOT NULL
