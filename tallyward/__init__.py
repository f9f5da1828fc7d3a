"""Monthly provider-operations reporting and data-quality control on Apache Spark."""

from tallyward.config import Feed, Settings

__all__ = ["Feed", "Settings"]
__version__ = "0.1.0"
