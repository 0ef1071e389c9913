"""Explicit schemas and readers for the lake's raw inputs. Schemas are never inferred."""
