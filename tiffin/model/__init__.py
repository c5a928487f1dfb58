"""Dimensions, facts and marts, defined as pure DataFrame transformations."""
