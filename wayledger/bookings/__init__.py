"""Build the ``booking_analytics`` wide table from operational sources and document records."""
