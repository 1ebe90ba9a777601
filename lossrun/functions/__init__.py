"""Column expressions shared by the operators: parsing, arithmetic, dates and risk rules."""
