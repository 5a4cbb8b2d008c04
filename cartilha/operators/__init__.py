"""Generic, domain-independent ``DataFrame -> DataFrame`` transformations."""
