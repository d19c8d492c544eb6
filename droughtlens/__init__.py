"""droughtlens: county-month climate panels and drought scores joined to nutrition surveillance, on Spark."""

__version__ = "0.1.0"
