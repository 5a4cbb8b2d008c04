"""Literacy indicators by student, school, municipality, state and year."""
