"""Training, persistence, inference and evaluation of the box-score models with Spark MLlib."""
