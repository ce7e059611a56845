"""Jobs that extract, load, maintain and validate the ledger."""
