"""A training set that caches preprocessing results across model fits to avoid repeated scans."""

import threading
import time
from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import DataFrame

from fareloom.config import FEATURES
from fareloom.models.classifier import LogisticConfig, fit_examples, merge_examples
from fareloom.models.fitted import FitResult
from fareloom.models.regressor import GBTConfig, fill_cells, fit_binned_examples
from fareloom.operators.quantiles import feature_distributions
from fareloom.workspace import materialize


class TrainingSet:
    """Clean trips with lazily cached feature distributions and binned and aggregated examples."""

    def __init__(self, trips: DataFrame) -> None:
        self._trips = trips
        self._prepared: dict[Hashable, tuple[Any, float]] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def fit(self, settings: GBTConfig | LogisticConfig) -> FitResult:
        """Fit a model. Thread-safe; the reported time includes preprocessing, even if cached."""
        if isinstance(settings, LogisticConfig):
            examples, agg_time = self._once(
                "examples", lambda: merge_examples(self._trips)
            )
            classifier, fit_time = _timed(lambda: fit_examples(examples, settings))
            return FitResult(
                classifier.pipeline(), classifier.n_trips, agg_time + fit_time
            )

        distributions, distribution_time = self._once(
            "distributions",
            lambda: materialize(feature_distributions(self._trips, FEATURES)),
        )
        binned, binning_time = self._once(
            settings.bins,
            lambda: fill_cells(self._trips, settings.bins, distributions=distributions),
        )
        model, fit_time = _timed(lambda: fit_binned_examples(binned, settings))
        return FitResult(
            model, binned.n_trips, distribution_time + binning_time + fit_time
        )

    def _once(self, key: Hashable, compute: Callable[[], Any]) -> tuple[Any, float]:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._prepared:
                self._prepared[key] = _timed(compute)
            return self._prepared[key]


def _timed(func: Callable[[], Any]) -> tuple[Any, float]:
    start_time = time.perf_counter()
    return func(), time.perf_counter() - start_time
