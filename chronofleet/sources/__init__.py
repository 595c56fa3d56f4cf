"""Readers for the fleet's inputs: decoded history, JSON-lines files and the message log."""
