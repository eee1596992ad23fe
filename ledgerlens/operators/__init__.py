"""DataFrame -> DataFrame operators: rules, cube, recency, reshape, cumulative."""
