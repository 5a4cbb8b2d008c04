"""Data quality checks for each layer, and gates that block failing data from being published."""
