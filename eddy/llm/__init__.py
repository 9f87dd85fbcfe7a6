"""Operators for preparing language-model training data.

Each module holds one operator: functions from DataFrame or column to DataFrame
or column, plus the query that applies it to the ``documents`` or ``embeddings``
table of a folder. Operators name the columns they read as arguments; other
columns, whatever their names, pass through untouched or are left out.
"""
