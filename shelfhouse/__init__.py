"""A Bronze, Silver and Gold warehouse for a book catalogue, built on Spark."""

from shelfhouse.session import build_session
from shelfhouse.sources.warehouse import Table, Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
