"""Readers for the three input types: CSV folders, Parquet exports and delivery archives."""
