"""Quayflow: a Spark warehouse and analytics library for container-port feeds."""

__version__ = "0.2.0"
