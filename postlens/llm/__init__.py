"""Preparation of text corpora for language-model training.

Every operator takes DataFrames with column names as parameters, works on whole
texts and tables, and is independent of the monitoring jobs of the library.
"""
