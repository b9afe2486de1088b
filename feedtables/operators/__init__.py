"""DataFrame operators: latest rows per key, merges, conforming, nesting, joins, graphs and sinks."""
