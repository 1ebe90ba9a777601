"""Skew-resistant primitives that keep tasks balanced when one key dominates the data."""
