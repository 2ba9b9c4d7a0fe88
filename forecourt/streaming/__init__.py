"""Structured Streaming jobs over the sales feed."""

__all__ = []
