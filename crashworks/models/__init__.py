"""Statistical models fitted on the collision records."""
