"""Multi-step jobs: the current data, the store, loads, refreshes and layouts."""
