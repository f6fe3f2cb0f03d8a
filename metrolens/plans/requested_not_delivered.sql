-- Area-quarters requested by saved manifests but absent from the panel.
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
man AS (
    SELECT folder, file_name, saved_at, body,
           from_json(body, '{"selected_areas": {"geo_ids": ["VARCHAR"]}, "firm_attributes": {"firm_age": ["VARCHAR"]}, "worker_attributes": {"attr2": ["VARCHAR"]}, "indicators": ["VARCHAR"], "quarters": ["VARCHAR"]}') AS m
    FROM qwi_manifests WHERE json_valid(body)
),
req AS (
    SELECT DISTINCT file_name, geo_id, TRY_CAST(split_part(q, '.', 1) AS INTEGER) AS year,
           TRY_CAST(split_part(q, '.', 2) AS INTEGER) AS quarter
    FROM (SELECT file_name, unnest(m.selected_areas.geo_ids) AS geo_id, m.quarters AS qs FROM man WHERE folder = 'current'),
         LATERAL (SELECT unnest(qs) AS q)
)
SELECT r.file_name, r.geo_id, r.year, r.quarter
FROM req r ANTI JOIN (SELECT DISTINCT geography, year, quarter FROM panel) p
  ON p.geography = r.geo_id AND p.year = r.year AND p.quarter = r.quarter
