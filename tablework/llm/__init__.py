"""Preparation of text collections for training language models."""
