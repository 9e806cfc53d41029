"""Readers for the marketplace's extracts and logs, and sinks for results."""

from marketlens.sources.tables import Extracts, SCHEMAS

__all__ = ["Extracts", "SCHEMAS"]
