"""Text corpus preparation for language-model training.

Operators take and return DataFrames, and `jobs` applies each one to its input table. They read only
the specified columns, so other column names are unrestricted.
"""
