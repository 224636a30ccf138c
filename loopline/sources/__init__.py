"""Readers for station readings, station positions and weather series."""
