"""Prediction and clustering models trained on current requests."""
