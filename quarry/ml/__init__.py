"""Classifier pipeline on MLlib: feature selection, seeded split, random
forest training, accuracy, persistence and batch or streaming scoring."""
