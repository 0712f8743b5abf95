"""Delay analyses over the fact table, by cause, carrier, airport, aircraft and network."""
