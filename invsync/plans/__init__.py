"""Jobs: entity mappings, change sets, outboxes and reports over the landed tables.

Every public job takes ``(spark, root)``, where ``root`` is the folder holding
the landed Parquet tables, and returns a lazy DataFrame. The DataFrame-level
building blocks beside them take and return DataFrames only.
"""
