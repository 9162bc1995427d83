"""Multi-step jobs that keep a persisted warehouse up to date."""
