"""Define, build, publish and refresh datasets, and run the full pipeline."""
