"""Column expressions: timestamp arithmetic, calendar labels and string predicates."""
