"""Bin numeric values into labelled ranges, such as the 15-minute intervals of a match."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Bands:
    """Consecutive ranges with inclusive upper bounds. The last range has no upper bound."""

    edges: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.edges or list(self.edges) != sorted(set(self.edges)):
            raise ValueError(f"edges must be given in rising order, got {self.edges}")
        if len(self.labels) != len(self.edges) + 1 or len(set(self.labels)) < len(
            self.labels
        ):
            raise ValueError(
                f"{len(self.edges)} edges need {len(self.edges) + 1} distinct labels"
            )

    def label(self, value: Column) -> Column:
        """Return the label of the value's band. Nulls fall into the last band."""
        band = when(value <= self.edges[0], self.labels[0])
        for edge, label in zip(self.edges[1:], self.labels[1:]):
            band = band.when(value <= edge, label)
        return band.otherwise(self.labels[-1])
