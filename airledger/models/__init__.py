"""Statistical models fitted to historical readings."""
