"""The default as-of time at which plans evaluate a dataset."""

from datetime import datetime

from tallybook.run import Run

SNAPSHOT_RUN = Run.start(time=datetime(2024, 2, 15, 12))
