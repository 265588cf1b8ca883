"""Versioned (SCD Type 2) history of each employee's salary, bonus and position."""
