-- Typed records of the stored extract request files.
WITH man AS (
    SELECT folder, file_name, saved_at, body,
           from_json(body, '{"selected_areas": {"geo_ids": ["VARCHAR"]}, "firm_attributes": {"firm_age": ["VARCHAR"]}, "worker_attributes": {"attr2": ["VARCHAR"]}, "indicators": ["VARCHAR"], "quarters": ["VARCHAR"]}') AS m
    FROM qwi_manifests WHERE json_valid(body)
)
SELECT folder, file_name, m.selected_areas.geo_ids AS geo_ids, m.quarters AS quarters,
       m.indicators AS indicators, m.firm_attributes.firm_age AS firm_ages,
       list_transform(m.worker_attributes.attr2, lambda x: CASE WHEN x = 'EO' THEN 'E0' ELSE x END) AS education,
       list_sort(list_distinct(list_transform(m.quarters, lambda q: TRY_CAST(split_part(q, '.', 1) AS INTEGER)))) AS years
FROM man
