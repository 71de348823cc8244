"""Writing tables: overwrite, append-with-create, partitioned and Hive-format targets."""
