"""Reports, the full build and the incremental refresh."""
