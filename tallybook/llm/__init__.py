"""Operators that turn raw pages, documents and conversations into language-model training data.

Nothing else in tallybook imports this subpackage. Operators that add columns preserve the input
columns, but overwrite any with the same name as an added column.
"""
