"""Scalar expressions: safe casts, literals, calendar attributes and distances."""
