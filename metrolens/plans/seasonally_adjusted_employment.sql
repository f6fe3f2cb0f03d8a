-- Quarterly employment with each series' seasonal factor taken out.
WITH panel AS (
    SELECT geography, year, quarter, firmage_label, emp
    FROM qwi_extract
    WHERE regexp_full_match(geography, '[0-9]{7}') AND year IS NOT NULL
      AND quarter BETWEEN 1 AND 4
      AND firmage_label IN ('All Firm Ages', '0-1 Years', '2-3 Years', '4-5 Years')
      AND education_label = 'All Education Categories'
    QUALIFY row_number() OVER (
        PARTITION BY geography, year, quarter, firmage_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
series AS (SELECT *, 4 * year + quarter AS t FROM panel),
ratios AS (
    SELECT s.*, s.emp / nullif((a.emp / 2.0 + b.emp + s.emp + c.emp + d.emp / 2.0)::DOUBLE / 4, 0) AS ratio
    FROM series s
    LEFT JOIN series a ON (a.geography, a.firmage_label, a.t) = (s.geography, s.firmage_label, s.t - 2)
    LEFT JOIN series b ON (b.geography, b.firmage_label, b.t) = (s.geography, s.firmage_label, s.t - 1)
    LEFT JOIN series c ON (c.geography, c.firmage_label, c.t) = (s.geography, s.firmage_label, s.t + 1)
    LEFT JOIN series d ON (d.geography, d.firmage_label, d.t) = (s.geography, s.firmage_label, s.t + 2)
),
means AS (SELECT geography, firmage_label, quarter, avg(ratio) AS m FROM ratios GROUP BY ALL),
overall AS (
    SELECT geography, firmage_label, avg(m) AS overall FROM means GROUP BY ALL HAVING count(m) = 4
),
adjusted AS (
    SELECT r.*, m.m / nullif(o.overall, 0) AS factor, r.emp / nullif(m.m / nullif(o.overall, 0), 0) AS adjusted
    FROM ratios r JOIN means m USING (geography, firmage_label, quarter) LEFT JOIN overall o USING (geography, firmage_label)
)
SELECT x.geography, x.firmage_label, x.year, x.quarter, x.emp, x.factor, x.adjusted,
       round(x.adjusted / nullif(p.adjusted, 0) - 1, 9) AS growth
FROM adjusted x
LEFT JOIN adjusted p ON (p.geography, p.firmage_label, p.t) = (x.geography, x.firmage_label, x.t - 1)
