"""Savepoints for rolling back merges when late events arrive for already merged loads.

A load must behave as a single run even when merged incrementally, e.g. when a sync stops
mid-interval. Late events can supersede an event kept by the earlier deduplication, which can
require restoring the values it overwrote. Each merge therefore records its starting table state
and log position. Published files are immutable, so a rollback only restores the old part lists.
"""

from collections.abc import Sequence
from datetime import datetime

from wakeline.plans.raw_log import MIRROR_POSITION_KEY, REMOVED_THROUGH_KEY
from wakeline.sources.store import TableStore, Transaction

# Savepoints created by the latest merge, and the (version, index) of the latest valid savepoint.
_SAVEPOINTS_KEY = "mirror.savepoints"
_LATEST_SAVEPOINT_KEY = "mirror.newest_savepoint"
_SAVEPOINT_MARKER = "@"


def save(change: Transaction, tables: Sequence[str], last_load: datetime) -> None:
    """Create a savepoint before merging events from loads up to ``last_load``."""
    previous_ref = change.properties.get(_LATEST_SAVEPOINT_KEY)
    if not previous_ref or previous_ref[0] != change.version:
        seal(change)
    savepoints = change.properties.setdefault(_SAVEPOINTS_KEY, [])
    for name in tables:
        change.replace(
            f"{name}{_SAVEPOINT_MARKER}{len(savepoints)}", change.parts[name]
        )
    change.properties[_LATEST_SAVEPOINT_KEY] = (change.version, len(savepoints))
    position = change.properties[MIRROR_POSITION_KEY]
    savepoints.append(
        {
            "last_load": last_load.isoformat(),
            "position": position,
            "earlier": previous_ref,
        }
    )


def seal(change: Transaction) -> None:
    """Finalize merged loads by clearing all savepoints, for when tables change outside a load.

    Late events for those loads are merged as a separate run.
    """
    change.properties.pop(_LATEST_SAVEPOINT_KEY, None)
    change.properties.pop(_SAVEPOINTS_KEY, None)
    change.parts = {
        name: parts
        for name, parts in change.parts.items()
        if _SAVEPOINT_MARKER not in name
    }


def roll_back_merges(
    store: TableStore, change: Transaction, first_load: datetime
) -> datetime | None:
    """Roll back merges from ``first_load`` onward and return the latest load rolled back, if any.

    Stops at loads finalized by ``seal``, or where required events have expired or old data
    directories have been deleted.
    """
    last_rolled_back = None
    while latest_ref := change.properties.get(_LATEST_SAVEPOINT_KEY):
        snapshot, suffix = (
            store.snapshot(latest_ref[0]),
            f"{_SAVEPOINT_MARKER}{latest_ref[1]}",
        )
        savepoint = snapshot.properties[_SAVEPOINTS_KEY][latest_ref[1]]
        last_load = datetime.fromisoformat(savepoint["last_load"])
        if last_load < first_load or not _is_log_complete(
            change, savepoint["position"]["through"]
        ):
            break
        saved_parts = {
            name.removesuffix(suffix): snapshot.parts[name]
            for name in snapshot.parts
            if name.endswith(suffix)
        }
        if not store.holds(part for parts in saved_parts.values() for part in parts):
            break
        change.parts.update(saved_parts)
        change.properties.update(
            {
                MIRROR_POSITION_KEY: savepoint["position"],
                _LATEST_SAVEPOINT_KEY: savepoint["earlier"],
            }
        )
        last_rolled_back = max(last_rolled_back or last_load, last_load)
    return last_rolled_back


def _is_log_complete(change: Transaction, after_event_id: int | None) -> bool:
    removed_through = change.properties.get(REMOVED_THROUGH_KEY)
    return removed_through is None or (
        after_event_id is not None and removed_through <= after_event_id
    )
