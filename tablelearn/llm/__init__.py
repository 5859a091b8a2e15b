"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface, followed by the
query that applies it to the shared tables. Nothing outside this package
imports it.
"""
