"""Scoring configuration: the time window, the as-of instant and quantile settings."""

from __future__ import annotations

from dataclasses import dataclass

# The reference scoring window: invoices from 2010-12-01 00:00 to 2011-12-02 00:00,
# both inclusive, with recency measured to the window end.
REFERENCE_START = "2010-12-01 00:00:00"
REFERENCE_END = "2011-12-02 00:00:00"

# Metrics scored, in the order of the three-digit code (R, F, M).
METRICS = ("recency", "frequency", "monetary")

# Percentile positions of the quartile cut points.
QUARTILES = (25, 50, 75, 100)

# Accuracy of the quantile sketch that brackets each exact percentile.
# Relative rank error is 1 / accuracy; a bracket holds about 4 / accuracy of the rows.
SKETCH_ACCURACY = 10_000

# Segment key: a customer scored separately in each country it buys from.
SEGMENT_KEYS = ("customer_id", "country")


@dataclass(frozen=True)
class ScoringWindow:
    """Lines with ``start <= invoice_ts <= end`` are scored; recency counts to ``as_of``."""

    start: str = REFERENCE_START
    end: str = REFERENCE_END
    as_of: str | None = None

    @property
    def as_of_ts(self) -> str:
        return self.as_of or self.end


REFERENCE_WINDOW = ScoringWindow()
