-- Latest delivered value of every valid workforce cell.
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
)
SELECT * FROM panel
