"""Operators that prepare text for language-model training.

Each module holds one operator: DataFrames in, DataFrames out.  The functions
that take ``(spark, input_dir)`` apply an operator to a whole stored table.
Nothing else in the library imports this subpackage.
"""
