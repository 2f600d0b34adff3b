"""Operators that prepare text collections for language-model training.

Each module holds one operator over DataFrames; `reports` holds the jobs that apply
them to the stored tables.
"""
