"""Readers for landed market data. All use explicit schemas rather than schema inference."""
