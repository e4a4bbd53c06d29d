"""Preparation of language-model training data: scoring, filtering, dedupe, mixing and packing."""
