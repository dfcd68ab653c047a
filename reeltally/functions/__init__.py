"""Column expressions composed from Spark's built-in functions; none of them triggers a job."""
