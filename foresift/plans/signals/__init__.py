"""Sensor signals and images."""
