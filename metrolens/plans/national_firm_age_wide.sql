-- National employment per quarter by firm age, first available education row.
WITH national AS (
    SELECT year, quarter, firmage_label, education_label, emp
    FROM qwi_national
    QUALIFY row_number() OVER (
        PARTITION BY year, quarter, firmage_label, education_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
)
SELECT year, quarter,
       arg_min(emp, list_position(['All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree'], education_label)) FILTER (WHERE firmage_label = 'All Firm Ages' AND emp IS NOT NULL AND list_position(['All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree'], education_label) IS NOT NULL) AS all_ages,
       arg_min(emp, list_position(['All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree'], education_label)) FILTER (WHERE firmage_label = '0-1 Years' AND emp IS NOT NULL AND list_position(['All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree'], education_label) IS NOT NULL) AS age_0_1,
       arg_min(emp, list_position(['All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree'], education_label)) FILTER (WHERE firmage_label = '2-3 Years' AND emp IS NOT NULL AND list_position(['All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree'], education_label) IS NOT NULL) AS age_2_3,
       arg_min(emp, list_position(['All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree'], education_label)) FILTER (WHERE firmage_label = '4-5 Years' AND emp IS NOT NULL AND list_position(['All Education Categories', 'Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree'], education_label) IS NOT NULL) AS age_4_5
FROM national GROUP BY year, quarter
