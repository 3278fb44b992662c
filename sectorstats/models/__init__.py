"""Models for imputing missing weights and cells, forecasting future years, and identifying peer groups."""
