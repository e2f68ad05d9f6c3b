"""General DataFrame operators: picks per key, keys, joins, load modes, nesting, quality."""
