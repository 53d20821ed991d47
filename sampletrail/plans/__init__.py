"""Orchestration of models and tables: the warehouse, its loads and builds, and the scheduled runs."""
