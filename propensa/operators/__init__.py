"""DataFrame-to-DataFrame operators: aggregation, joins, scoring, ranking, models and reports."""
