"""Clustering-based anomaly detection for network connection records, on Apache Spark."""

import sys

from pyspark import cloudpickle

from outskirts.operators.assignment import Clustering
from outskirts.operators.detection import Detector
from outskirts.operators.encoding import FeatureSpace, learn_space
from outskirts.operators.recipes import (
    BISECTING_ONE_HOT_SCALED,
    GMM_ONE_HOT_SCALED,
    KMEANS_ONE_HOT,
    KMEANS_ONE_HOT_SCALED,
    KMEANS_SIMPLE,
    train,
    train_recipes,
)
from outskirts.session import get_session
from outskirts.sources.captures import read_connections
from outskirts.sources.files import Location
from outskirts.sources.model_files import load_detector, save_detector
from outskirts.sweep import run_sweep

__version__ = "0.1.0"

__all__ = [
    "BISECTING_ONE_HOT_SCALED",
    "GMM_ONE_HOT_SCALED",
    "KMEANS_ONE_HOT",
    "KMEANS_ONE_HOT_SCALED",
    "KMEANS_SIMPLE",
    "Clustering",
    "Detector",
    "FeatureSpace",
    "Location",
    "get_session",
    "learn_space",
    "load_detector",
    "read_connections",
    "run_sweep",
    "save_detector",
    "train",
    "train_recipes",
]

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
