"""Recipes, tuning and workflows that compose operators and models into pipelines."""
