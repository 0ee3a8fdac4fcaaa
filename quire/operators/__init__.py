"""Composable DataFrame steps; each takes and returns DataFrames and touches no paths."""
