"""Runnable jobs: each takes a session and the folder holding the stored
tables (``{name}.parquet``), runs one plan with its standard parameters and
returns the result DataFrame without collecting it."""
