-- Growth of yearly total national employment, first year 0.
WITH national AS (
    SELECT year, quarter, firmage_label, education_label, emp
    FROM qwi_national
    QUALIFY row_number() OVER (
        PARTITION BY year, quarter, firmage_label, education_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
totals AS (SELECT year, sum(coalesce(emp, 0)) AS total FROM national GROUP BY year)
SELECT year,
       CASE WHEN lag(total) OVER (ORDER BY year) IS NULL THEN 0.0
            ELSE (total - lag(total) OVER (ORDER BY year))::DOUBLE / nullif(lag(total) OVER (ORDER BY year), 0)
       END AS trend
FROM totals
