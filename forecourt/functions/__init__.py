"""Column expressions: text parsing, money, dates and phones."""
