-- Size class of every metropolitan area from its 2022 population.
WITH sizes AS (
    SELECT CBSA AS CBSACode, max(POPESTIMATE2022) AS POPESTIMATE2022,
           CASE WHEN max(POPESTIMATE2022) < 500000 THEN 'SMALL'
                WHEN max(POPESTIMATE2022) < 1000000 THEN 'MEDIUM'
                ELSE 'LARGE' END AS MetroSize
    FROM cbsa_population
    WHERE LSAD = 'Metropolitan Statistical Area'
    GROUP BY CBSA
)
SELECT CBSACode, POPESTIMATE2022, MetroSize FROM sizes
