"""Scaling analysis for queries and training jobs across executor and worker counts."""
