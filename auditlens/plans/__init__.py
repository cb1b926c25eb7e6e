"""Logical plans of the usage model: datasets, model joins and metrics."""
