"""Models trained and applied with Spark. Each model's size is bounded regardless of data volume."""
