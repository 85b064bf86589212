"""Operators for building language-model training data, and their jobs.

Each module holds one operator with its own interface and the job of
``(spark, tables_dir)`` that applies it to a whole table.
"""
