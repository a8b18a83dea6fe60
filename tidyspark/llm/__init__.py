"""Preparation of text corpora for training language models: language identification,
deduplication, quality and privacy filters, source mixing, tokenisation and search.

Every module works on a DataFrame of documents (or conversations) and has a query function
taking ``(spark, tables_dir)`` that applies it to the whole table of that folder.
"""
