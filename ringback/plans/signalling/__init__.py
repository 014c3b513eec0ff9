"""Probe health and call outcome analyses over decoded packets."""
