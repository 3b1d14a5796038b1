"""Statistical models learned from trading history."""
