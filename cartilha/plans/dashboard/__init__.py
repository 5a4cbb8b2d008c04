"""Dashboard queries: load any gold variant, apply the selector filters, and compute each panel."""
