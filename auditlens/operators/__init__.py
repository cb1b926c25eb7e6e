"""General DataFrame operators the usage model is built from.

They take any DataFrame and column names, build lazy plans from built-in
expressions, and are written to stay correct and balanced when one key holds a
large share of the rows.
"""
