"""Profiling, cleaning, segmentation and targeting of the customer spreadsheets."""
