-- Status of incoming extract requests against the saved set.
WITH parsed AS (
    SELECT folder, file_name, saved_at,
           from_json(replace(body, '"EO"', '"E0"'), '{"selected_areas": {"geo_ids": ["VARCHAR"]}, "firm_attributes": {"naics_level": "VARCHAR", "selected_naics": ["VARCHAR"], "ownership": "VARCHAR", "fas": "VARCHAR", "firm_age": ["VARCHAR"], "firm_size": ["VARCHAR"]}, "worker_attributes": {"group": "VARCHAR", "attr1": ["VARCHAR"], "attr2": ["VARCHAR"]}, "indicators": ["VARCHAR"], "quarters": ["VARCHAR"], "export_labels": "BOOLEAN", "worker_xing": "VARCHAR"}') AS c,
           json_valid(body) AS ok
    FROM qwi_manifests
),
incoming AS (
    SELECT * FROM parsed WHERE folder = 'incoming'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY saved_at DESC) = 1
),
current AS (SELECT * FROM parsed WHERE folder = 'current'),
st AS (
    SELECT i.file_name,
           CASE WHEN i.ok AND EXISTS (SELECT 1 FROM current c WHERE c.ok AND c.c IS NOT DISTINCT FROM i.c) THEN 'duplicate'
                WHEN EXISTS (SELECT 1 FROM current c WHERE c.file_name = i.file_name) THEN 'updated'
                ELSE 'new' END AS status
    FROM incoming i
)
SELECT file_name, status, (SELECT coalesce(bool_and(status = 'duplicate'), true) FROM st) AS all_matched
FROM st
