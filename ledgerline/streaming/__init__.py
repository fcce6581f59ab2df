"""Structured Streaming jobs over the ATM status topics."""
