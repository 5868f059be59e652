"""Domain-independent DataFrame operators that handle heavy data skew."""
