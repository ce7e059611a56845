"""Standalone jobs that expose each stage of the report and reminder pipelines.

Use them to inspect the output of a single rule when a customer disputes a figure or an invoice is
missing from a letter. They call the same operators as the reports.
"""
