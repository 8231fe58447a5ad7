"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame, and
the job that applies it to a stored table with production parameters.
Operators read the columns they name and keep clear of any others, so extra
columns do no harm.
"""
