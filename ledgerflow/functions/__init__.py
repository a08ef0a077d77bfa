"""Column expressions shared by the operators; all run as native Spark code."""
