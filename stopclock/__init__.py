"""Transit reliability analytics on Spark: headway and punctuality metrics from polled arrival predictions."""

from stopclock.modes import BUS, MODES, TRAIN, RawLogs
from stopclock.session import build_session
from stopclock.sources.dataset import Dataset
from stopclock.sources.store import Store

__all__ = ["BUS", "MODES", "TRAIN", "Dataset", "RawLogs", "Store", "build_session"]
