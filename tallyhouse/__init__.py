"""Load, validate and analyse retail-banking data on Apache Spark."""

from tallyhouse.schema import Bank
from tallyhouse.session import build_session

__all__ = ["Bank", "build_session"]
