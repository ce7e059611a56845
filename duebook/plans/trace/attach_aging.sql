-- uses: unfiltered_items
SELECT
    *,
    (DATE '2025-06-30' - post_gl_date::DATE)::INT AS age_days,
    if(age_days BETWEEN 0 AND 30, oa, 0) AS age_0_30,
    if(age_days BETWEEN 31 AND 60, oa, 0) AS age_31_60,
    if(age_days BETWEEN 61 AND 90, oa, 0) AS age_61_90,
    if(age_days BETWEEN 91 AND 180, oa, 0) AS age_91_180,
    if(age_days BETWEEN 181 AND 360, oa, 0) AS age_181_360,
    if(age_days > 360, oa, 0) AS age_over_360
FROM unfiltered_items
