"""DataFrame operators: windowed measures, joins, scaling, ranking, de-duplication and graphs."""
