"""Column expressions shared by the operators: tokenising, parsing, formatting and time."""
