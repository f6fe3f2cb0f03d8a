-- Cells whose value changed between consecutive deliveries.
WITH d AS (
    SELECT geography, year, quarter, firmage_label, education_label, loaded_at, file_name, max(emp) AS emp
    FROM qwi_extract
    GROUP BY geography, year, quarter, firmage_label, education_label, loaded_at, file_name
),
f AS (
    SELECT *,
           row_number() OVER w AS pos,
           CASE WHEN row_number() OVER w > 1 AND lag(emp) OVER w IS DISTINCT FROM emp THEN 1 ELSE 0 END AS changed,
           first_value(emp) OVER (PARTITION BY geography, year, quarter, firmage_label, education_label
                                  ORDER BY loaded_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_emp,
           last_value(emp) OVER (PARTITION BY geography, year, quarter, firmage_label, education_label
                                 ORDER BY loaded_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_emp
    FROM d
    WINDOW w AS (PARTITION BY geography, year, quarter, firmage_label, education_label ORDER BY loaded_at, file_name)
)
SELECT geography, year, quarter, firmage_label, education_label, count(*) AS deliveries,
       sum(changed)::BIGINT AS changes, any_value(first_emp) AS first_emp, any_value(last_emp) AS last_emp
FROM f
GROUP BY geography, year, quarter, firmage_label, education_label
HAVING sum(changed) > 0
