"""Corpus preparation for language-model training: de-duplication, filtering, tokenising, search and formatting.

Every operator takes DataFrames and column names and returns a DataFrame. Modules named for an operator
also hold the job over a folder of tables that applies it with production settings.
"""
