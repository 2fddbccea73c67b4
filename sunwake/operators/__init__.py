"""DataFrame transformations for casting, merging, ordering and exporting telemetry."""
