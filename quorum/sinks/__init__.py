"""Sinks: per-vote CSV and JSON files and their read-back."""
