"""Storage for tables and logs, using plain folders and Spark's built-in writers."""
