"""Spark jobs that build, load, validate and query a travel agency's bookings data lake."""
