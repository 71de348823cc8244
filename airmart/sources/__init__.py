"""Reading the airline tables: declared schemas, extracts and JDBC sources."""
