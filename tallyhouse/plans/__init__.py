"""Batch analyses and jobs, with one package per domain."""
