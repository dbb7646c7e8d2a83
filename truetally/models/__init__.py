"""Statistical models fitted to stored order and spend data."""
