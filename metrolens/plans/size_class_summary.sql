-- Metros per size class with population range.
WITH sizes AS (
    SELECT CBSA AS CBSACode, max(POPESTIMATE2022) AS POPESTIMATE2022,
           CASE WHEN max(POPESTIMATE2022) < 500000 THEN 'SMALL'
                WHEN max(POPESTIMATE2022) < 1000000 THEN 'MEDIUM'
                ELSE 'LARGE' END AS MetroSize
    FROM cbsa_population
    WHERE LSAD = 'Metropolitan Statistical Area'
    GROUP BY CBSA
)
SELECT MetroSize, count(*) AS metros, min(POPESTIMATE2022) AS min_pop,
       max(POPESTIMATE2022) AS max_pop, count(*) FILTER (WHERE POPESTIMATE2022 IS NULL) AS null_pop
FROM sizes GROUP BY MetroSize
