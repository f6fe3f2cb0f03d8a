-- National young-firm share per year, lag and growth.
WITH national AS (
    SELECT year, quarter, firmage_label, education_label, emp
    FROM qwi_national
    QUALIFY row_number() OVER (
        PARTITION BY year, quarter, firmage_label, education_label
        ORDER BY loaded_at DESC, file_name DESC) = 1
),
share_q AS (
    SELECT year, quarter,
           sum(CASE WHEN firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years') THEN emp END)::DOUBLE
             / nullif(sum(CASE WHEN firmage_label = 'All Firm Ages' THEN emp END), 0) AS s
    FROM national WHERE education_label = 'All Education Categories'
    GROUP BY year, quarter
),
share_y AS (SELECT year, avg(s) AS YF_emp_share FROM share_q GROUP BY year),
share_trend AS (
    SELECT year, YF_emp_share,
           lag(YF_emp_share) OVER (ORDER BY year) AS lagged_emp_share,
           (YF_emp_share - lag(YF_emp_share) OVER (ORDER BY year))
             / nullif(lag(YF_emp_share) OVER (ORDER BY year), 0) AS trend
    FROM share_y
)
SELECT year, YF_emp_share, lagged_emp_share, trend FROM share_trend
