"""Multi-step jobs that modify stored data, with steps ordered so that an interrupted job is safe to rerun."""
