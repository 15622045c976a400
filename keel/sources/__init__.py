"""Readers for the raw input tables and the telemetry captures."""
