-- Cells loaded at the same time with different values.
SELECT geography, year, quarter, firmage_label, education_label, loaded_at,
       list_sort(list(DISTINCT emp) FILTER (WHERE emp IS NOT NULL)) AS "values",
       bool_or(emp IS NULL) AS has_null, count(DISTINCT file_name) AS files
FROM qwi_extract
GROUP BY geography, year, quarter, firmage_label, education_label, loaded_at
HAVING count(DISTINCT emp) + max(CASE WHEN emp IS NULL THEN 1 ELSE 0 END) >= 2
