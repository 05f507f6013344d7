"""Reading the order topic and input tables, and storing layer tables."""
