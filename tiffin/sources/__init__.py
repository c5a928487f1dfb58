"""Readers for landed feeds, relational tables, document-store exports and paginated APIs."""
