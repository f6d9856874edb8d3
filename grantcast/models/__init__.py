"""Classifiers that fit a whole hyperparameter grid on all cross-validation splits at once."""
