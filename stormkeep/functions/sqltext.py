"""Helpers for building Spark SQL expression text."""

from __future__ import annotations


def quote_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"
