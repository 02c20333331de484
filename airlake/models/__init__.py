"""Pollution and sensor behaviour models, fitted with Spark ML."""
