"""Continuous scoring of arriving rows with a saved model."""
