"""Spec-driven fact tables from nested call records, built on Spark."""
