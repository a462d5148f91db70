"""Scalar Column expressions shared across jobs."""
