"""Read-only analyses of staged reports, object store listings and harvested entities."""
