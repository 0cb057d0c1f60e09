"""Classifier presets, training, scoring, persistence and experiments."""
