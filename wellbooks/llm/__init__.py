"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and a thin
``run_*`` function that applies it to the tables of a data folder.
"""
