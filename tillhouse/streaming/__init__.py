"""Structured Streaming consumers of the payment event stream."""
