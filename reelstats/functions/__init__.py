"""Column expressions: award-text parsing, date parsing and nested casts.

All are built from native Spark SQL functions so they run inside
whole-stage code generation, with no Python evaluation per row.
"""
