-- Every value of every valid workforce cell, with the span of load times in which it was current.
WITH moments AS (
    SELECT geography, year, quarter, firmage_label, education_label, loaded_at, emp
    FROM qwi_extract
    WHERE regexp_full_match(geography, '[0-9]{7}') AND year IS NOT NULL
      AND quarter BETWEEN 1 AND 4
      AND firmage_label IN ('All Firm Ages', '0-1 Years', '2-3 Years', '4-5 Years')
      AND education_label IN ('All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree')
      AND loaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY geography, year, quarter, firmage_label, education_label, loaded_at
        ORDER BY file_name DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER cell AS number, lag(emp) OVER cell AS previous
    FROM moments
    WINDOW cell AS (PARTITION BY geography, year, quarter, firmage_label, education_label ORDER BY loaded_at)
)
SELECT geography, year, quarter, firmage_label, education_label, loaded_at AS valid_from,
       lead(loaded_at) OVER (
           PARTITION BY geography, year, quarter, firmage_label, education_label ORDER BY loaded_at) AS valid_to, emp
FROM numbered
WHERE number = 1 OR emp IS DISTINCT FROM previous
