"""Column expressions shared by the operators: money, durations, calendar."""
