"""Readers that turn raw published layouts into typed tables."""
