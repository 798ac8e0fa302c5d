"""Outcome and goal models. Every fitted model has a ``score`` method that adds its predictions to a DataFrame."""
