"""Readers for registry exports and supplier catalogues, and writers for exports."""
