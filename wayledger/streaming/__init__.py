"""Streaming jobs. Each can be stopped at any point and restarted against the same lake."""
