"""Readers that turn raw exports (CSV text, lab lines, picture files) into typed tables."""
