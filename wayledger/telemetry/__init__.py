"""The operations dashboard: metric series, alarms and pipeline log views."""
