"""Serialize a detector to a single JSON document and load it without the training data."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

import numpy as np

from outskirts.models.centers import Centers
from outskirts.models.mixture import Mixture
from outskirts.models.tree import CenterTree
from outskirts.operators.assignment import Clustering
from outskirts.operators.detection import Detector
from outskirts.operators.encoding import FeatureSpace, ReadyVectors
from outskirts.sources.files import Location

FORMAT_VERSION = 1

_SPACES = {cls.__name__: cls for cls in (FeatureSpace, ReadyVectors)}
_MODELS = {cls.__name__: cls for cls in (Centers, CenterTree, Mixture)}


def save_detector(detector: Detector, file: Location, **notes: Any) -> None:
    """Save the category encoding, standard deviations, models, thresholds and metadata. Fails if the file exists."""
    space = detector.clustering.space
    models = [
        {
            "k": k,
            "kind": type(model).__name__,
            "parameters": {
                name: _dump_array(array) for name, array in model.parameters().items()
            },
            "thresholds": list(detector.thresholds[k]),
        }
        for k, model in detector.clustering.models.items()
    ]
    document = {
        "format_version": FORMAT_VERSION,
        "space": {"kind": type(space).__name__, "parameters": asdict(space)},
        "models": models,
        "notes": notes,
    }
    file.publish_text(json.dumps(document))


def load_detector(file: Location) -> Detector:
    """Load a saved detector. Numeric values round-trip losslessly, so it flags exactly the same records."""
    document = json.loads(file.read_text())
    if document.get("format_version") != FORMAT_VERSION:
        raise ValueError(f"{file.path} is not a detector in format {FORMAT_VERSION}")
    space = _SPACES[document["space"]["kind"]](**document["space"]["parameters"])
    models, thresholds = {}, {}
    for entry in document["models"]:
        parameters = {
            name: np.reshape(array["values"], array["shape"])
            for name, array in entry["parameters"].items()
        }
        models[entry["k"]] = _MODELS[entry["kind"]](**parameters)
        thresholds[entry["k"]] = entry["thresholds"]
    return Detector(Clustering(space, models), thresholds)


def _dump_array(array: np.ndarray) -> dict[str, Any]:
    return {"shape": array.shape, "values": array.ravel().tolist()}


class DetectorRegistry:
    """A file-based registry of detectors. Versions start at 1 and are published atomically."""

    def __init__(self, folder: Location):
        self.folder = folder

    def newest_version(self) -> int:
        """Return the latest version, or 0 if the registry is empty."""
        return max(
            (int(name.removesuffix(".json")) for name in self.folder.names("*.json")),
            default=0,
        )

    def publish(self, detector: Detector, **notes: Any) -> int:
        """Register a detector with optional metadata, such as its training data source, and return its version."""
        version = self.newest_version() + 1
        save_detector(detector, self.folder / f"{version}.json", **notes)
        return version

    def load(self, version: int) -> Detector:
        """Load the given detector version."""
        return load_detector(self.folder / f"{version}.json")

    def notes(self, version: int) -> dict[str, Any]:
        """Return the metadata published with the given version."""
        return json.loads((self.folder / f"{version}.json").read_text()).get(
            "notes", {}
        )
