"""DataFrame-to-DataFrame operators that take their column names from the caller."""
