"""Composed jobs: each reads the raw tables and chains operators into one plan."""
