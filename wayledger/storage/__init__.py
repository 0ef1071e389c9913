"""Storage layer for job output, with atomic commits."""
