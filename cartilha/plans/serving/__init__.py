"""Export gold data to serving applications."""
