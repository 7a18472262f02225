"""Whole analyses and the model object built from the operators."""
