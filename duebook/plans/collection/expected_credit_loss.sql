-- A state's chance of loss is the sum over all ways that lead from it to the oldest bucket.
-- uses: aging_roll_rates, month_end_states, invoice_receipts
WITH RECURSIVE exits AS (
    SELECT from_state, to_state, sum(invoices) / sum(sum(invoices)) OVER (PARTITION BY from_state) AS chance
    FROM aging_roll_rates
    WHERE from_state <> to_state
    GROUP BY 1, 2
), ways (age_state, reached, chance) AS (
    SELECT state, state, 1::DOUBLE
        FROM unnest(['0_30', '31_60', '61_90', '91_180', '181_360', 'over_360']) states (state)
    UNION ALL
    SELECT age_state, to_state, ways.chance * exits.chance FROM ways JOIN exits ON from_state = reached
), unpaid AS (
    SELECT state AS age_state, count(*) AS invoices, sum(s.amount - (
        SELECT coalesce(sum(r.amount), 0) FROM invoice_receipts r WHERE r.doc_no = s.doc_no AND applied_day <= month_end
    )) AS exposure
    FROM month_end_states s
    WHERE month_end = DATE '2025-06-30'
    GROUP BY state
)
SELECT
    age_state, loss_chance, coalesce(u.invoices, 0) AS invoices, coalesce(u.exposure, 0) AS exposure,
    coalesce(u.exposure, 0) * loss_chance AS provision
FROM (SELECT age_state, sum(if(reached = 'over_360', chance, 0)) AS loss_chance FROM ways GROUP BY age_state)
LEFT JOIN unpaid u USING (age_state)
