"""Readers and writers for input tables, CSV deliveries, job outputs, fitted parameters and the result store."""
