-- National knowledge-intensity ratio per year, lag and growth.
WITH national AS (
    SELECT year, quarter, firmage_label, education_label, emp
    FROM qwi_national
    QUALIFY row_number() OVER (
        PARTITION BY year, quarter, firmage_label, education_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
int_c AS (
    SELECT year, quarter, firmage_label,
           sum(CASE WHEN education_label = 'Bachelor''s degree or advanced degree' THEN emp END)::DOUBLE
             / nullif(sum(CASE WHEN education_label IN ('Less than high school', 'High school or equivalent, no college', 'Some college or Associate degree', 'Bachelor''s degree or advanced degree') THEN emp END), 0) AS r
    FROM national
    WHERE firmage_label <> 'All Firm Ages' AND education_label <> 'All Education Categories'
    GROUP BY year, quarter, firmage_label
),
int_y AS (SELECT year, avg(r) AS knowledge_intensity_ratio FROM int_c GROUP BY year),
int_trend AS (
    SELECT year, knowledge_intensity_ratio,
           lag(knowledge_intensity_ratio) OVER (ORDER BY year) AS lagged_intensity_ratio,
           (knowledge_intensity_ratio - lag(knowledge_intensity_ratio) OVER (ORDER BY year))
             / nullif(lag(knowledge_intensity_ratio) OVER (ORDER BY year), 0) AS trend
    FROM int_y
)
SELECT year, knowledge_intensity_ratio, lagged_intensity_ratio, trend FROM int_trend
