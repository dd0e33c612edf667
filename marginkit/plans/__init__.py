"""Composite jobs: month reports, the monthly run, the uncovered audit, ranking and publishing."""
