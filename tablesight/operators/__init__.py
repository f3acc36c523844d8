"""DataFrame -> DataFrame operators: rows, aggregates, joins, samples, SQL, profiles, quality, search."""
