"""Read-only reports on staff, payroll cost, turnover and the organisation."""
