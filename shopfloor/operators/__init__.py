"""DataFrame operators: cleaning, joins, statistics, scaling and trimming."""
