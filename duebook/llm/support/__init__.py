"""Shared utilities for corpus operators: array helpers, Arrow tasks and data skew handling."""
