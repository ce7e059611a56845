"""I/O for the ledger, stored tables, run output and the shared scratch folder."""
