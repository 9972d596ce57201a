"""Plans: the corpus view over the shelf tables, the query catalogue and the report jobs."""
