"""Emotion analysis jobs: summarisation, emotion labelling, and model training and evaluation."""
