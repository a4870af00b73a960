"""DataFrame operators that handle data skew by keeping work on hot keys distributed."""
