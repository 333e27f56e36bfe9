"""End-to-end jobs. Each query is a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding the landed and warehouse tables as
``<name>.parquet``. Jobs that write (clean table, CSV files, warehouse
tables, stream sinks) write under a new run-unique folder in the session's
shared checkpoint folder and return what they wrote, read back.
"""
