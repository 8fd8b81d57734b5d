"""Whole jobs: the staged collocation run and the outputs derived from it."""
