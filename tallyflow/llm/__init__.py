"""Operators that prepare text for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` binds
them to a folder of tables.
"""
