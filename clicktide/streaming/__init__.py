"""Structured Streaming implementations of the operators."""
