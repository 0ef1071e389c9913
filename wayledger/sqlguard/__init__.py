"""Validation, row limiting, execution and result verification for logged ad-hoc SQL."""
