"""Readers for simulation exports and side tables, and the cleaning steps
that turn raw exports into the fact tables every metric starts from."""
