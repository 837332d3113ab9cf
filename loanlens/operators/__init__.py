"""General table operators: joins, ordered picks, statistics."""
