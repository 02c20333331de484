"""An air-quality data lake on Spark: load, curate, analyse and monitor sensor readings."""

__version__ = "0.1.0"
