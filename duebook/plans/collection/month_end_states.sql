-- The state of every invoice at each month end from its issue to June 2025.
-- uses: invoice_settlements
SELECT
    doc_no, amount, month_end,
    CASE
        WHEN settled_day <= month_end THEN 'settled'
        WHEN month_end - inv_day <= 30 THEN '0_30'
        WHEN month_end - inv_day <= 60 THEN '31_60'
        WHEN month_end - inv_day <= 90 THEN '61_90'
        WHEN month_end - inv_day <= 180 THEN '91_180'
        WHEN month_end - inv_day <= 360 THEN '181_360'
        ELSE 'over_360'
    END AS state
FROM (
    SELECT *, last_day(unnest(generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH))) AS month_end
    FROM invoice_settlements
)
WHERE inv_day <= month_end
