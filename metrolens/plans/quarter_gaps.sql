-- Quarters missing inside each geography's observed span.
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
q AS (SELECT DISTINCT geography, year * 4 + quarter - 1 AS qi FROM panel),
spans AS (SELECT geography, min(qi) AS lo, max(qi) AS hi FROM q GROUP BY geography),
spine AS (SELECT geography, unnest(range(lo, hi + 1)) AS qi FROM spans)
SELECT s.geography, (s.qi // 4)::INTEGER AS year, (s.qi % 4 + 1)::INTEGER AS quarter
FROM spine s ANTI JOIN q ON q.geography = s.geography AND q.qi = s.qi
