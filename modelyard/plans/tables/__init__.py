"""Common table operations: filters, joins, set operations, derived columns and CSV I/O."""
