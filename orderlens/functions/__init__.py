"""Column expressions: time arithmetic, order parsing rules and metric formulas.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""
