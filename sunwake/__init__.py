"""Load, store, stream and analyse solar-car fleet telemetry on Apache Spark."""

from sunwake.catalog import Catalog, Signal

__all__ = ["Catalog", "Signal"]
