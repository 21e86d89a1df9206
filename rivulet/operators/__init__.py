"""Table operators: SQL steps, joins, ranking, sessionization and the recommender."""
