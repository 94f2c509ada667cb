"""Reading and writing: landing folders, ZIP archives, delimited text and Parquet tables."""
