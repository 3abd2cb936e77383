"""Readers for the domain tables and the trade wire format."""
