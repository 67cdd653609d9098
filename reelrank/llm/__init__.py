"""Operators for preparing language-model training text with Spark.

Each module holds one operator on DataFrames: near and exact duplicates,
secrets, licenses, benchmark leaks, language, chat formatting, web archives,
tokenization and token counts.  Nothing else in the library imports this
subpackage.
"""
