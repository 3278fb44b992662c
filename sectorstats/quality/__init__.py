"""Data quality checks on cells and weights, covering issues that a pipeline run silently ignores."""
