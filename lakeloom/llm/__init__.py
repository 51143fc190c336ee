"""Operators for preparing language-model training text and vectors at scale.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing else in the library imports this subpackage.
"""
