"""The sales warehouse's jobs and reports, ready to run on a folder of Parquet tables.

Each query takes a session and that folder and returns a DataFrame. One that writes tables does
so in a new warehouse inside the session's shared folder. Where SQL can state a result, a
DuckDB statement stands beside the query, and the tests compare the two.
"""
