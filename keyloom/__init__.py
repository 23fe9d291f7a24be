"""Keyloom: Data Vault hub loads, SCD Type 2 history and key/value documents on Apache Spark."""

__version__ = "0.1.0"
