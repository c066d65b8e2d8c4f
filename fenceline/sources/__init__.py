"""Data sources: raw record tables, uploaded CSV files and their arrival notices."""
