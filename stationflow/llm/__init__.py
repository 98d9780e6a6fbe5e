"""Operators that prepare text corpora for language-model training.

Each module holds one operator over ordinary DataFrames; ``queries`` applies
them to a folder of tables. Nothing outside this subpackage imports it.
"""
