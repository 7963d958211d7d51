"""Domain-agnostic DataFrame operators: merges, sequences, joins and graphs."""
