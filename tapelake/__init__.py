"""Exchange trades and order books on Apache Spark."""

from tapelake.session import build_session
from tapelake.sources.dataset import Dataset
from tapelake.sources.site import Site

__all__ = ["Dataset", "Site", "build_session"]
