"""Readers for the raw inputs and parsers that turn raw lines into typed rows."""
