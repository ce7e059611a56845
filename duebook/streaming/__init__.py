"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the available files, returns the table and stops. When restarted with the same ``out``,
it resumes from its checkpoint. Postings can reach the ledger months late and must still be counted, so there
is no watermark. Aggregation state is retained indefinitely, in RocksDB unless the session overrides it. Individual
rows are never kept in state: a stream that needs to deduplicate them stores them in a table (see ``seen``).

Micro-batches are upserted by key as absolute values, never as increments, so replaying a batch
after a restart is idempotent.
"""
