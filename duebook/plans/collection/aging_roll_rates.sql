-- uses: month_end_states
SELECT
    this.month_end, this.state AS from_state, later.state AS to_state, count(*) AS invoices, sum(this.amount) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY this.month_end, this.state) AS roll_rate
FROM month_end_states this
JOIN month_end_states later ON later.doc_no = this.doc_no AND later.month_end = last_day(this.month_end + 1)
WHERE this.state <> 'settled'
GROUP BY 1, 2, 3
