"""Default plan parameters, which can be overridden with keyword arguments."""

from __future__ import annotations

from datetime import datetime, timezone

from kerbside.functions.geometry import Viewport

REPORT_TIME = datetime(2020, 9, 30, 12, tzinfo=timezone.utc)
TRAINING_CUTOFF = datetime(2020, 9, 30, tzinfo=timezone.utc)
REPLAY_FROM = datetime(2020, 10, 1, tzinfo=timezone.utc)
SNAPSHOT_REPORT_TIME = datetime(2020, 10, 3, 0, 10, tzinfo=timezone.utc)

# The city map's initial viewport, and the filter for open stations that accept bank cards.
CITY_VIEW = Viewport(west=-0.44458, south=39.42956, east=-0.20258, north=39.51945)
OPEN_WITH_TERMINAL = "status = 'OPEN' AND banking"
