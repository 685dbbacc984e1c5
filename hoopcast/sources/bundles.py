"""Atomic loading of a league's four tournament tables as one bundle."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hoopcast.sources.snapshots import SnapshotResult, Snapshot
from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import Tables


class InvalidBundleError(ValueError):
    """Raised when a member table is empty or the seeds lack the `season` or `team_id` join key."""


def read_bundle_members(tables: Tables, league: str) -> dict[str, DataFrame]:
    """Read each member table from the source, filtered to the league and without validation."""
    members = {
        "results": tables["tourney_results"],
        "detailed": tables["box_scores"].filter(col("phase") == "tourney"),
        "seeds": tables.as_stored("tourney_seeds"),
        "slots": tables["tourney_slots"],
    }
    return {name: df.filter(col("league") == league) for name, df in members.items()}


def load_bundle(
    tables: Tables, league: str, snapshot_root: Folder, now: datetime
) -> SnapshotResult:
    """Return the cached bundle if it is fresh; otherwise reload it from the source, validate and cache it.

    If validation fails, raises `InvalidBundleError` before anything is written.
    """
    return Snapshot(snapshot_root / league).serve(
        lambda: _validate_members(read_bundle_members(tables, league)), now
    )


def _validate_members(members: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    if not {"season", "team_id"} <= set(members["seeds"].columns):
        raise InvalidBundleError("the seeds need the columns season and team_id")
    empty_members = [name for name, df in members.items() if df.isEmpty()]
    if empty_members:
        raise InvalidBundleError(f"no rows in {', '.join(empty_members)}")
    return members
