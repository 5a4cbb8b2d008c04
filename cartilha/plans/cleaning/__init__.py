"""Student record cleaning and join key repair."""
