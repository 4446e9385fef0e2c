"""Track the build progress, run number and label definition of each snapshot."""

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from duebook.policy import LabelDefinition
from duebook.sources.files import FileSystem

LAYERS = ("bronze", "silver", "gold")


class SnapshotProgress(NamedTuple):
    """Build progress of one snapshot date.

    ``layers`` counts the layers, from bronze up, that are complete and built from the one below.
    ``label_defs`` names the definition of the stored labels, or two if a switch was interrupted.
    """

    run_no: int | None = None
    layers: int = 0
    label_defs: Collection[str] = ()

    def is_finished(self, definition: LabelDefinition) -> bool:
        """Return whether all layers are up to date and the labels use this definition."""
        return self.layers == len(LAYERS) and set(self.label_defs) == {definition.name}


class RunLog:
    """Append-only log of numbered JSON files. The latest entry holds the progress of every date.

    Every job that overwrites a layer logs its dates before modifying any file and again on
    completion, so a date that is partially written, or has stale downstream layers, is never
    reported as finished.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._files = FileSystem(spark, root)

    def status(self) -> dict[date, SnapshotProgress]:
        """Return the progress of every logged date."""
        if not (latest := self._latest_entry()):
            return {}
        entry = json.loads(self._files.first_line(self._entry_file(latest)))
        return {
            date.fromisoformat(day): SnapshotProgress(**state)
            for day, state in entry.items()
        }

    def begin_run(self, dates: Collection[date]) -> None:
        """Assign the next run number to the dates and reset their progress for a full build."""
        status = self.status()
        run_no = max((state.run_no or 0 for state in status.values()), default=0) + 1
        for day in dates:
            status[day] = status.get(day, SnapshotProgress())._replace(
                run_no=run_no, layers=0
            )
        self._append(status)

    @contextmanager
    def replacing(
        self,
        layer: str,
        dates: Collection[date],
        definition: LabelDefinition | None = None,
    ) -> Iterator[None]:
        """Log progress around an overwrite of the dates in one layer. Gold takes a definition."""
        layer_index = LAYERS.index(layer)
        new_defs = [definition.name] if definition else []
        before = self.status()
        during, after = dict(before), dict(before)
        for day in dates:
            run_no, layers, old_defs = before.get(day, SnapshotProgress())
            during[day] = SnapshotProgress(
                run_no, min(layers, layer_index), sorted({*old_defs, *new_defs})
            )
            after[day] = SnapshotProgress(
                run_no,
                layer_index + 1 if layers >= layer_index else layers,
                new_defs or old_defs,
            )
        if during != before:
            self._append(during)
        yield
        if after != during:
            self._append(after)

    def _append(self, status: Mapping[date, SnapshotProgress]) -> None:
        entry = {
            day.isoformat(): state._asdict() for day, state in sorted(status.items())
        }
        self._files.publish(
            self._entry_file(self._latest_entry() + 1), json.dumps(entry).encode()
        )

    def _latest_entry(self) -> int:
        stems = (name.removesuffix(".json") for name in self._files.names(self.root))
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _entry_file(self, entry_no: int) -> str:
        return f"{self.root}/{entry_no:08}.json"
