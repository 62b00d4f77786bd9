"""Preparing large text, page and embedding tables for model training.

Operators take DataFrames and return DataFrames; the functions named
``*_job`` apply one operator to a folder of Parquet tables.
"""
