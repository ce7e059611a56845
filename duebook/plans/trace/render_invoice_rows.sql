-- uses: format_invoice_cells
WITH escaped AS (
    SELECT *, [
        cell.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
            .replace('"', '&quot;').replace('''', '&#x27;')
        FOR cell IN [po_text, invoice_text, currency_text]
    ] AS free_text
    FROM format_invoice_cells
)
SELECT * EXCLUDE (free_text), format(
    '<tr><td>{}</td><td>{}</td><td>{}</td><td class="amount">{}</td><td class="amount">{}</td>'
        || '<td>{}</td><td>{}</td><td class="days">{}</td></tr>',
    free_text[1], free_text[2], date_text, total_text, open_text, free_text[3], due_text, days_text
) AS row_html
FROM escaped
