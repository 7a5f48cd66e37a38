"""DataFrame transforms: release selection, validation, curation, analytics."""
