"""Pipeline jobs. Each reads stored tables, applies operators, writes the result and logs its run.

Every job is idempotent: rerunning it, even after an interruption, produces the same tables.
"""
