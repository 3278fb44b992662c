"""Indicators: metrics derived from the saved datasets or from their underlying cells and weights."""
