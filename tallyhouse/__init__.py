"""A real-time e-commerce warehouse on Spark: facts, dimensions and reports built from two raw message streams."""
