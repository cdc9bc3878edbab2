"""Readers and writers for the film inputs and the analysis outputs."""

from reelstats.sources.tables import FilmInputs, read_inputs, read_table

__all__ = ["FilmInputs", "read_inputs", "read_table"]
