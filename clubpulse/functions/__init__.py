"""Column expressions shared by the operators: weeks, folding, labels, formats."""
