"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenisation.

Operators are DataFrame-to-DataFrame functions, and ``queries`` applies each one to a corpus directory.
Unless documented otherwise, an operator

- returns every input row with its output columns added, overwriting input columns of the same name;
- treats null text as empty, and returns an empty DataFrame with the full schema for empty input;
- writes intermediate tables to ``spark.checkpoint.dir``, where they remain until the enclosing
  ``scratch_scope``, if any, exits.

Nothing else in duebook depends on this package.
"""
