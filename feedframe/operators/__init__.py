"""Table operators: aggregates, ordering, deduplication, named transformations, joins."""
