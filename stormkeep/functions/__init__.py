"""Column expressions that clean the release text: built-in Spark functions only."""
