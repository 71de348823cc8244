"""Table-agnostic DataFrame operators the reports are built from."""
