"""Handwritten digit classification: image preprocessing, scoring, training and evaluation."""
