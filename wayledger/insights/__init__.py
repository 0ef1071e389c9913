"""Cross-record analytics: run and customer linkage, cancellation risk and amount outliers."""
