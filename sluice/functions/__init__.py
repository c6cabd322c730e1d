"""Column expressions for parsing landed text: CSV fields, JSON fields and strict casts.

All of them are built from Spark's built-in functions, so they run inside the
JVM and compose with any DataFrame, batch or streaming.
"""
