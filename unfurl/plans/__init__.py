"""Ready-made jobs over a landing zone folder: each takes ``(spark, root)`` and returns a DataFrame."""
