"""Readers that turn raw text tables into typed DataFrames, and text writers."""
