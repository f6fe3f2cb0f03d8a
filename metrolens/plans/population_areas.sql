-- Metropolitan and micropolitan area rows of the population file.
SELECT CBSA AS CBSACode, POPESTIMATE2022, LSAD
FROM cbsa_population
WHERE LSAD IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
