"""Column expressions shared by the sources and operators."""

__all__ = [
]
