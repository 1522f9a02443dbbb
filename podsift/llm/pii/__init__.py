"""Detect PII and credentials and replace them with realistic surrogates."""
