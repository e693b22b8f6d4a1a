"""Readers and decoders that turn raw feeds into typed rows."""
