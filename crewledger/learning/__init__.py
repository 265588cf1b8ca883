"""Models for attrition risk, salary benchmarks, payroll forecasts and anomaly detection."""
