"""Whole-table operators: parsing dialects, line and file checks, landing and keyed analysis."""
