"""Table schemas, readers and run storage."""
