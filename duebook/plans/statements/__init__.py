"""Jobs that group overdue invoices into statements, resolve their recipients and render them."""
