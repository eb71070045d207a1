"""DataFrame-to-DataFrame building blocks: filters, joins, aggregates, rankings."""
