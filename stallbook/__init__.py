"""Stallbook: PySpark analytics for an online marketplace.

Queries and jobs are in ``stallbook.queries``. This module exports their argument types and the
session builder.
"""

from stallbook.dashboard.slicers import Slicers
from stallbook.session import build_session
from stallbook.sources.database import Database
from stallbook.sources.marketplace import Marketplace
from stallbook.sources.raw_csv import CsvFiles
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.arrivals import Pace

__all__ = [
    "CsvFiles",
    "Database",
    "Marketplace",
    "Pace",
    "Slicers",
    "Warehouse",
    "build_session",
]
