"""Column expressions: flight status predicates, durations and calendar ranges."""
