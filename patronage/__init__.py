"""Customer analytics for online shops, on Apache Spark."""

from patronage.shop import Shop

__all__ = ["Shop"]
