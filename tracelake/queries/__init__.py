"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query runs one library job on the tables in a data folder (see
:mod:`tracelake.sources.datasets`) and doubles as a usage example for that job. Queries that write
data use a new lake in the scratch folder. ``sql/`` defines their results in plain SQL.
"""
