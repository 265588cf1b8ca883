"""Workforce records, payroll runs and HR analytics as Spark jobs."""

from crewledger.reports.employees import create_views
from crewledger.session import build_session
from crewledger.sources.warehouse import StepRefused, Warehouse, open_tables

__all__ = ["StepRefused", "Warehouse", "build_session", "create_views", "open_tables"]
