"""Reading and writing: table schemas, Parquet, CSV, JSON, databases and the table store."""
