"""Models trained on the events and the catalog.

Models that predict future outcomes train only on data before a ``cutoff``, so that later data can be
used for evaluation.
"""

from datetime import datetime, timezone

DEFAULT_CUTOFF = datetime(2025, 4, 21, tzinfo=timezone.utc)
