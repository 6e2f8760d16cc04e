"""Plans: the star-schema builds, reports, quality checks and warehouse operations."""
