"""End-to-end batch jobs: each reads inputs, applies the transformations and publishes to a lake."""
