"""Column expressions for money, timestamps, missing values and CSV parsing, using only built-in Spark functions."""
