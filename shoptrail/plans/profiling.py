"""Profiling job: build one profile per user from clean events, and maintain a multi-season profile store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exists

from shoptrail.functions import named
from shoptrail.operators import profiles
from shoptrail.plans.ingest import load_clean_events
from shoptrail.plans.workspace import Workspace
from shoptrail.schemas import FEATURES, PROFILE_SCHEMA
from shoptrail.sources.scratch import materialize
from shoptrail.sources.sizing import limit_task_size
from shoptrail.sources.tables import (
    read_table,
    replace_partitions,
    require_columns,
    save_table,
    write_table,
)
from shoptrail.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def profile(
    spark: SparkSession, workspace: Workspace, *, exact: bool = False
) -> DataFrame:
    """Build and save user profiles from the clean events, and return the saved table.

    By default, profiles are computed per source file and then merged, so means, shares and modes are approximate
    for users who appear in multiple files. With ``exact``, they are computed over the full history instead.
    """
    events = load_clean_events(spark, workspace)
    with limit_task_size(spark, workspace.clean_events, workspace.streamed_events):
        profiles_df = (
            profiles.user_profiles(events)
            if exact
            else profiles.merged_file_profiles(events)
        )
        return save_table(profiles_df, workspace.profiles)


def load_profiles(
    spark: SparkSession, workspace: Workspace, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Load the profile table and validate that it has ``user_id`` and the given feature columns."""
    profiles_df = read_table(spark, workspace.profiles)
    require_columns(profiles_df, ["user_id", *features], "profile")
    return profiles_df


class RefreshableProfiles:
    """Merged profiles stored alongside per-file profiles, so a refresh only scans events from redelivered files."""

    def __init__(self, spark: SparkSession, workspace: Workspace):
        self._spark = spark
        self._pieces = workspace.file_profiles
        self._table = VersionedTable(spark, workspace.merged_profiles)

    def read(self) -> DataFrame:
        """Return one merged profile per user."""
        return self._table.read().drop("files")

    def build(self, events: DataFrame) -> None:
        """Rebuild all profiles from the full set of clean events."""
        write_table(
            profiles.user_profiles(events, by=["file_idx"]), self._pieces, ["file_idx"]
        )
        self._table.replace(self._merge(self._saved_pieces()))

    def refresh(self, events: DataFrame, file_indices: Sequence[int]) -> DataFrame:
        """Refresh profiles incrementally. ``events`` must hold all clean events of the files in ``file_indices``.

        Only users in the old or new version of those files are re-merged. Returns each affected user with the
        ``action`` taken: insert, update or delete. Idempotent, so a retry completes an interrupted refresh.
        """
        new_file_profiles = materialize(profiles.user_profiles(events, by=["file_idx"]))
        replace_partitions(new_file_profiles, self._pieces, "file_idx", file_indices)

        existing = self._table.read()
        in_redelivered_file = exists(
            "files", lambda file_idx: file_idx.isin(*file_indices)
        )
        affected_users = materialize(
            existing.where(in_redelivered_file)
            .select("user_id")
            .union(new_file_profiles.select("user_id"))
            .distinct()
        )
        merged = materialize(
            self._merge(
                self._saved_pieces().join(affected_users, "user_id", "left_semi")
            )
        )
        self._table.replace(
            existing.join(affected_users, "user_id", "left_anti").unionByName(merged)
        )

        previous_users = existing.join(
            affected_users, "user_id", "left_semi"
        ).selectExpr("user_id", "true AS was")
        action_expr = "CASE WHEN was IS NULL THEN 'insert' WHEN stays IS NULL THEN 'delete' ELSE 'update' END"
        joined = previous_users.join(
            merged.selectExpr("user_id", "true AS stays"), "user_id", "full"
        )
        return materialize(joined.select("user_id", *named(action=action_expr)))

    def _saved_pieces(self) -> DataFrame:
        return read_table(
            self._spark, self._pieces, {"file_idx": "int", **PROFILE_SCHEMA}
        )

    @staticmethod
    def _merge(file_profiles: DataFrame) -> DataFrame:
        return profiles.merge_profiles(
            file_profiles, "file_idx", files="collect_list(file_idx)"
        )


class ProfileStore:
    """One cumulative profile per user across seasons, updated incrementally without rereading historical events.

    Each change is committed atomically, so an interrupted job leaves the store unchanged.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = VersionedTable(spark, location)

    def seasons(self) -> list[str]:
        """Return the names of the stored seasons, oldest first."""
        return self._table.notes().get("seasons", [])

    def read(self) -> DataFrame:
        """Return the profiles, each with the ``action`` applied by the latest season: insert, update or keep."""
        return self._table.read()

    def add_season(self, name: str, season_profiles: DataFrame) -> bool:
        """Upsert a season's profiles. Return False without making changes if the season is already stored."""
        seasons = self.seasons()
        if name in seasons:
            log.info("Season %s is already in the profile store", name)
            return False
        if seasons:
            merged = profiles.add_season(self.read(), season_profiles)
        else:
            user_id, *features = PROFILE_SCHEMA
            merged = profiles.nullify_non_finite(season_profiles).selectExpr(
                user_id, "'insert' AS action", *features
            )
        self._table.replace(merged, seasons=[*seasons, name])
        return True
