"""Jobs: each reads the input tables from a folder and produces one result,
plus the end-to-end run of all layers."""
