"""DataFrame operators: parsing, filters, counts, joins, digests, sketches."""
