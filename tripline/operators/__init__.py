"""Relational building blocks: conditions, lookups, aggregates, timelines, exact quantiles and graph ranks."""
