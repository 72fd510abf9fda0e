"""Batch jobs that compose operators and write the results to tables. Each job returns the data it wrote."""
