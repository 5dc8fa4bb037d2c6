"""Feature pipelines, models and evaluation on MLlib."""
