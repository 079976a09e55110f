"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames with the columns its docstring names, ignores
other columns, and works on whole texts. Jobs that the package offers by name
are functions of ``(spark, base_dir)`` in ``jobs``.
"""
