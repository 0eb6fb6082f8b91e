"""Read-only analytics on the star schema, feeds and logs. All take and return DataFrames."""
