-- Per extract file: deliveries, load times, rows, areas, vintage, inclusion.
SELECT file_name, count(DISTINCT loaded_at) AS deliveries, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded, count(*) AS rows, count(DISTINCT geography) AS areas,
       nullif(regexp_extract(file_name, 'QWI_([0-9]{4})', 1), '')::INTEGER AS vintage,
       (file_name LIKE '%.csv' AND file_name NOT LIKE '%YF%' AND NOT starts_with(file_name, 'QWI_USA')
        AND NOT starts_with(file_name, 'QWI_AllStates') AND NOT starts_with(file_name, 'USA')) AS included
FROM qwi_extract GROUP BY file_name
