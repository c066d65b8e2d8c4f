"""Threat detection and investigation: login attacks, network attacks and source IP profiling."""
