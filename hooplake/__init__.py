"""Basketball data warehouse on Spark: raw lake, staged models, standings, audits and analytics."""

from hooplake.session import build_session
from hooplake.sources.feeds import Feeds
from hooplake.sources.warehouse import Warehouse

__all__ = ["Feeds", "Warehouse", "build_session"]
