"""Operators that prepare text, vectors and web pages for training language models."""
