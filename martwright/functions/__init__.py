"""Column expressions composed of Spark's built-in functions.

Each takes a column name or an SQL expression string. None of them raises on invalid input,
with or without ANSI mode, and none depends on the session's time zone or locale.
"""
