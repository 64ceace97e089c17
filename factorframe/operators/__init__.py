"""Batch operators: plain functions that take and return DataFrames and models."""
