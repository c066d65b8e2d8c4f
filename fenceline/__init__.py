"""Fenceline: ingestion and analytics for firewall, VPN and network-flow logs on Apache Spark."""

__version__ = "0.1.0"
