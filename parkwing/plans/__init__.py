"""Batch jobs over the named tables of a folder.

Each job takes ``(spark, tables_dir, ...)``, reads the tables it needs and
returns a lazy DataFrame; jobs with side effects (files, outboxes, merged
tables) write under ``spark.checkpoint.dir`` and return what they wrote.
"""
