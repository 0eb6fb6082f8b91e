"""DataFrame transformations that never read the system clock or access stored tables.

An operator that updates a table takes its current rows and returns the updated rows.
"""
