"""Remove all duplicate byte strings of a given length by sorting suffixes in range-partitioned buckets."""

from duebook.llm.suffixes.dedup import remove_repeated_strings

__all__ = ["remove_repeated_strings"]
