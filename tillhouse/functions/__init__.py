"""Column expressions for dates, monetary amounts, text records and PII."""
