"""Column expressions for money, dates, employee records and user-entered text."""
