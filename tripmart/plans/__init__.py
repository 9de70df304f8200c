"""End-to-end jobs over a data folder, each returning a DataFrame."""
