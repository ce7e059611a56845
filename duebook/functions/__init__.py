"""Column expressions for money, dates and text. All use native Spark functions rather than UDFs."""
