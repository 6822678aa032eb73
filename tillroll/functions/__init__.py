"""Column expressions: revenue and decimal rules, dates, text rules and SQL function registration."""
