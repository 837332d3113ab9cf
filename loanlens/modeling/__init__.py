"""Sampling, evaluation and MLlib training for default scoring."""
