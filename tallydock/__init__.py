"""Load CSV deliveries of business-unit counts into tables, then audit and report on them."""

from tallydock.session import build_session
from tallydock.sinks import FolderStore, Period
from tallydock.sources import LandingFolder, LineArchive

__all__ = [
    "FolderStore",
    "LandingFolder",
    "LineArchive",
    "Period",
    "build_session",
]
