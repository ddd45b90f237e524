"""Early stopping on validation metrics."""

from collections.abc import Mapping, Sequence

from sensorlens.functions.metrics import Metric


class EarlyStopping:
    """Track one fold's validation metrics across boosting rounds, numbered from 1.

    Boosting stops once any metric has gone `patience` rounds without a strict improvement, or at
    `max_rounds`. Metrics that are undefined for the fold are ignored.
    """

    def __init__(
        self, metrics: Sequence[Metric], patience: int, max_rounds: int
    ) -> None:
        self._metrics = metrics
        self._patience = patience
        self._max_rounds = max_rounds
        self._best: dict[str, tuple[float, int]] = {}
        self.rounds = 0

    def observe(self, values: Mapping[str, float | None]) -> None:
        """Record the metric values for the next boosting round."""
        self.rounds += 1
        for metric in self._metrics:
            value = values.get(metric.name)
            if value is None:
                continue
            score = value if metric.higher_is_better else -value
            if metric.name not in self._best or score > self._best[metric.name][0]:
                self._best[metric.name] = (score, self.rounds)

    @property
    def earliest_stop(self) -> int:
        """The final round if no metric improves again, or `patience` if no metric is tracked."""
        earliest_best_round = min(self._best_rounds(), default=0)
        return min(earliest_best_round + self._patience, self._max_rounds)

    @property
    def stopped(self) -> bool:
        """Whether boosting should stop at the current round."""
        return self.rounds >= self.earliest_stop

    @property
    def best_round(self) -> int:
        """The best round of the first metric to exhaust `patience`, or else of the first metric."""
        best_rounds = self._best_rounds()
        plateaued = [
            best for best in best_rounds if self.rounds - best >= self._patience
        ]
        return (plateaued or best_rounds or [self.rounds])[0]

    def _best_rounds(self) -> list[int]:
        return [
            self._best[metric.name][1]
            for metric in self._metrics
            if metric.name in self._best
        ]
