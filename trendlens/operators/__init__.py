"""DataFrame-in, DataFrame-out operators: typing, joins, aggregates, ranks and search."""
