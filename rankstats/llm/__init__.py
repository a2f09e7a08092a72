"""Operators that prepare text, links and vectors for training language models."""
