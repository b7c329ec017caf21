"""Parsers that turn raw logs and files into typed tables and reject tables."""
