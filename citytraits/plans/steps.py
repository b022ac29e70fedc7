"""Steps with side effects, shared by batch and streaming jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.execution import materialize
from citytraits.operators import messages, responses, roster
from citytraits.operators.geofence import Geofence
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder
from citytraits.sources.members import MemberTable
from citytraits.sources.services import Clock
from citytraits.sources.stored import batch_folder

log = logging.getLogger(__name__)

_WAVE_SECONDS = 60


def parse_and_quarantine_messages(
    raw_messages: DataFrame, geofence: Geofence, quarantine: Folder
) -> DataFrame:
    """Parse messages once, quarantine the invalid ones, and return geofence matches for the valid ones.

    Matches are rebalanced by bounding box for writing: a low-volume box gets one file, a high-volume box many.
    """
    parsed_messages = materialize(
        messages.parse_messages(raw_messages, messages.POINT_COLUMNS)
    )
    quarantine.write_table(messages.filter_invalid_messages(parsed_messages))
    matches = geofence.hits(messages.filter_valid_messages(parsed_messages))
    return matches.select("city_pos", "seq", "screen_name", "protected").hint(
        "rebalance", "city_pos"
    )


def append_to_roster(users: DataFrame, folder: Folder, batch_id: int) -> None:
    """Give each of the stored ``users`` a line in ``roster``, or else a row in ``quarantine/roster_users``."""
    validated_users = users.select(
        "number", "city", "screen_name", roster.unwritable_reason().alias("reason")
    )
    if not (unwritable_users := validated_users.filter("reason IS NOT NULL")).isEmpty():
        quarantined_users = batch_folder(
            folder / "quarantine/roster_users", batch_id
        ).write_table(unwritable_users)
        log.warning(
            "%d admitted users cannot have a roster line and were quarantined.",
            quarantined_users.count(),
        )
    batch_folder(folder / "roster", batch_id).write_lines(
        validated_users.filter("reason IS NULL").select(roster.format_roster_line())
    )


def quarantine_roster_lines(inputs: Inputs, folder: Folder) -> DataFrame:
    """Quarantine and return the malformed roster lines."""
    return (folder / "quarantine/roster_lines").write_table(
        roster.summarize_invalid_lines(inputs.screened_lines())
    )


def get_or_create_member_table(inputs: Inputs, folder: Folder) -> MemberTable:
    """Return the folder's ``members`` table, creating it from the roster text if it does not exist."""
    member_table = MemberTable(folder / "members")
    quarantine_roster_lines(inputs, folder)
    if not member_table.present().is_published():
        member_table.write(0, inputs.listed_members())
    return member_table


class WaveScheduler:
    """Schedules work in waves of one or more rate-limit windows, sized to take about a minute of wall-clock time."""

    def __init__(self, clock: Clock):
        self._clock, self._length = clock, 1

    def of(self, work_df: DataFrame, n_windows: int) -> Iterator[DataFrame]:
        """Stage the work once, then yield each wave after a pause, with ``window`` renumbered from 0."""
        with Folder.scratch(work_df.sparkSession) as scratch:
            staged_df, first_window = scratch.write_table(work_df), 0
            while wave_size := min(self._length, n_windows - first_window):
                start_time, window_col = time.monotonic(), F.col("window")
                self._clock.sleep(limits.BATCH_PAUSE_SECONDS)
                last_window_start = (
                    self._clock.now() + (wave_size - 1) * limits.BATCH_PAUSE_SECONDS
                )
                yield staged_df.filter(
                    window_col.between(first_window, first_window + wave_size - 1)
                ).withColumn("window", window_col - first_window)
                # Tasks sleep on their own copies of the clock during a wave, so the driver's may need to catch up.
                if (lag_seconds := last_window_start - self._clock.now()) > 0:
                    self._clock.sleep(lag_seconds)
                if wave_size == self._length:
                    self._length = max(
                        int(
                            wave_size * _WAVE_SECONDS / (time.monotonic() - start_time)
                        ),
                        1,
                    )
                first_window += wave_size


def quarantine_unusable_responses(
    parsed_responses: DataFrame, quarantine: Folder
) -> DataFrame:
    """Parse scoring responses once, quarantine those with no key facets, and return the usable ones."""
    is_unusable = F.size("facets") == 0
    parsed_responses = materialize(
        parsed_responses.withColumn("body", F.when(is_unusable, F.col("body"))).drop(
            "profile"
        )
    )
    quarantine.write_table(
        responses.get_rejected_responses(parsed_responses.filter(is_unusable))
    )
    return responses.filter_usable_responses(parsed_responses, "facets")
