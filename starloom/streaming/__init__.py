"""Structured Streaming versions of the warehouse jobs.

Each job starts a query and returns it. Checkpoints are stored in the warehouse, so calling the
function again resumes where it stopped. Restated sales and late-arriving dimension members have
no lateness bound, so that state is kept in tables and no rows are dropped by a watermark.
"""
