-- Average quarterly total employment per metro-year and its growth.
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
yearly AS (
    SELECT right(geography, 5) AS CBSACode, year,
           coalesce(sum(coalesce(emp, 0)), 0)::DOUBLE / count(DISTINCT quarter) AS emp
    FROM panel
    WHERE firmage_label = 'All Firm Ages' AND education_label = 'All Education Categories'
      AND right(geography, 5) IN (SELECT CBSACode FROM sizes)
    GROUP BY 1, 2
)
SELECT CBSACode, year, emp,
       (emp - lag(emp) OVER (PARTITION BY CBSACode ORDER BY year))
         / nullif(lag(emp) OVER (PARTITION BY CBSACode ORDER BY year), 0) AS growth
FROM yearly
