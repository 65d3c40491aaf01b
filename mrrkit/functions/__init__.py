"""Column expressions shared by every model."""
