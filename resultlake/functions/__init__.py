"""Column -> Column functions: text normalisation, dates, links and cleaning rules.

All are native Spark expressions, so they run inside whole-stage code generation.
"""
