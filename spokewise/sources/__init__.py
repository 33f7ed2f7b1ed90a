"""Readers for the raw inputs: archive rows, station feed, weather documents, holidays."""

from spokewise.sources.tables import read_raw
