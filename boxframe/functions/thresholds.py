"""The grid of score thresholds used to evaluate a run."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ThresholdGrid:
    """Thresholds at the multiples of ``increment`` below 1, indexed from 1.

    Each is computed from an exact fraction. Accumulating floats would put the tenth multiple of 0.1 just below 1.
    """

    increment: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < self.increment < 1:
            raise ValueError("The increment must lie strictly between 0 and 1")

    @property
    def size(self) -> int:
        return math.ceil(1 / self._step) - 1

    def numbers(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.size))

    def threshold(self, index: Column) -> Column:
        return index.cast("double") * self._step.numerator / self._step.denominator

    def percent(self, index: Column) -> Column:
        """Return the threshold as a percentage, which is an integer if the increment is a whole percentage."""
        step = self._step * 100
        scaled = index.cast("long") * step.numerator
        return scaled if step.denominator == 1 else scaled / step.denominator

    def band(self, score: Column | str) -> Column:
        """Count the thresholds strictly below a score. A score passes threshold k if its band is at least k."""
        clamped = F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))
        nearest_index = F.rint(clamped / self.increment).cast("long")
        band = nearest_index - (clamped <= self.threshold(nearest_index)).cast("long")
        return F.least(F.greatest(band, F.lit(0)), F.lit(self.size))

    @property
    def _step(self) -> Fraction:
        return Fraction(str(self.increment))
