"""Models trained on the feature table. Each is fitted on Spark, persisted, and applied as column expressions."""
