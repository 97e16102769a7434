"""Prediction, scoring, segmentation and recommendation models trained on event data."""
