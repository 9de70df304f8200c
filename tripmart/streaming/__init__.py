"""Structured Streaming jobs that keep the layers current as data arrives."""

__all__ = []
