"""Product-growth analytics on Spark: funnels, retention, experiments, adoption and revenue."""

__version__ = "0.1.0"
