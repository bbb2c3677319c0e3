"""Spark jobs that turn a raw wholesale data lake into published reports and warehouse tables."""

from quaymart.sources.lake import Lake
from quaymart.storage.warehouse import Warehouse

__all__ = ["Lake", "Warehouse"]
