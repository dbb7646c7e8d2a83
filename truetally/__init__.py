"""Validated marketing metrics from messy order, ad-spend and alert exports, built on Spark."""

from truetally.session import build_session
from truetally.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
