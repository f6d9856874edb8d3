"""Operators that turn raw documents into training data for language models.

``jobs`` applies each operator to its table. Nothing else in the library imports this subpackage.
"""
