"""Writers for published files and for SQL databases."""
