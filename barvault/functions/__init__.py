"""Column expressions shared by the operators: clocks, text parsing, file names."""
