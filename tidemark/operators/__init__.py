"""DataFrame -> DataFrame operators built from Spark's own expressions."""
