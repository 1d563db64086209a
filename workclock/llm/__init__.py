"""Preparation of text corpora for language models: cleaning, de-duplication, screening, scoring and mixing.

Each module holds one operator on DataFrames of documents and the job that runs it over the stored tables.
Nothing outside this package imports it.
"""
