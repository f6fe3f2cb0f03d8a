-- Young-firm employment by year, state and size class, with all subtotals.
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
complete AS (
    SELECT geography, year FROM panel GROUP BY geography, year HAVING count(DISTINCT quarter) = 4
),
placed AS (
    SELECT p.year, p.geography[:2] AS state, s.MetroSize, s.CBSACode, p.firmage_label, coalesce(p.emp, 0) AS emp
    FROM panel p JOIN complete USING (geography, year) JOIN sizes s ON s.CBSACode = p.geography[-5:]
),
labelled AS (
    SELECT year, a.state, b.MetroSize, CBSACode, firmage_label, emp
    FROM placed, LATERAL (SELECT unnest([placed.state, 'All']) AS state) a,
         LATERAL (SELECT unnest([placed.MetroSize, 'All']) AS MetroSize) b
),
sums AS (
    SELECT year, state, MetroSize, count(DISTINCT CBSACode) AS metros,
           sum(CASE WHEN firmage_label <> 'All Firm Ages' THEN emp ELSE 0 END) / 4.0 AS young_emp,
           sum(CASE WHEN firmage_label = 'All Firm Ages' THEN emp ELSE 0 END) / 4.0 AS all_emp
    FROM labelled GROUP BY ALL
)
SELECT year, state, MetroSize, metros, young_emp::DOUBLE AS young_emp, all_emp::DOUBLE AS all_emp,
       100.0 * young_emp::DOUBLE / nullif(all_emp::DOUBLE, 0) AS young_share
FROM sums
