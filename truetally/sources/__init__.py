"""I/O for export files, database tables, the warehouse and scratch storage."""
