"""Standard business metric definitions and the reports built on them."""
