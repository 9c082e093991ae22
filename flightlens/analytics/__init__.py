"""Flight analyses, implemented as functions that take DataFrames and return a DataFrame."""
