"""DataFrame operators: filters, counts, joins, scores, selection and ranking."""
