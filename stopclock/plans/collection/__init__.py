"""Collection: ingest feed responses from the landing zone into the raw logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.analytics.feed_health import collected_date
from stopclock.jobs import marts
from stopclock.modes import BUS, MODES, TRAIN, Mode
from stopclock.operators.relational import union_all
from stopclock.plans import inputs
from stopclock.sources.dataset import Dataset
from stopclock.sources.tables import LOAD_NUMBER
