"""Matrix operations on tables that store one vector per row."""
