"""Road-accident records on Spark: from raw CSV files to cleaned tables, reports and models."""

from roadledger.register import Register
from roadledger.session import build_session

__all__ = ["Register", "build_session"]
