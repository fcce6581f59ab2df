"""Column functions: calendar windows, text clean-up, JSON orders and array helpers."""
