"""Metric queries and report jobs built from the operators."""
