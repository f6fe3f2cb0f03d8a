-- Mean quarterly young-firm share per geography and year, and its change.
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
quarterly AS (
    SELECT geography, year, quarter,
           coalesce(sum(CASE WHEN education_label = 'All Education Categories' AND firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years') THEN coalesce(emp, 0) END), 0) AS young,
           coalesce(sum(CASE WHEN education_label = 'All Education Categories' AND firmage_label = 'All Firm Ages' THEN coalesce(emp, 0) END), 0) AS alle
    FROM panel GROUP BY 1, 2, 3
),
yearly AS (
    SELECT geography, year,
           avg(CASE WHEN alle <> 0 THEN 100.0::DOUBLE * young / alle WHEN young > 0 THEN 0.0 END) AS share
    FROM quarterly GROUP BY 1, 2
)
SELECT geography, year, share,
       share - lag(share) OVER (PARTITION BY geography ORDER BY year) AS change
FROM yearly
