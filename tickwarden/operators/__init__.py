"""Composable DataFrame transformations used by the monitor."""
