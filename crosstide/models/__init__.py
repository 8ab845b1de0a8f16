"""Models trained across all symbols. Each step aggregates in Spark and collects only summary statistics."""
