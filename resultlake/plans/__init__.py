"""Jobs: each module builds one layer or report from the landing tables.

Functions named after a job take ``(spark, input_dir)`` and return a DataFrame;
the DataFrame -> DataFrame building blocks beside them can be reused on any
source.
"""
