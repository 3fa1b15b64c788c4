"""Column-expression building blocks shared by every operator.

All of them are Spark built-in expressions, so they stay inside whole-stage
code generation and never round-trip through Python.
"""
