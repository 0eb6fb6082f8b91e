"""Source readers for files, database tables and paginated APIs."""
