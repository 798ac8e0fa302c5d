"""A transactional store for match results, ratings and the feature table derived from them.

Every update starts from the stored state and changes all tables in a single atomic commit. The features therefore
always equal a full rebuild from the stored results and ratings, regardless of what was ingested or in which order.
Any job that accepts a feature table, results or aliases path also accepts a store path, as does any job that looks up
ratings.
"""

from __future__ import annotations

from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, struct, to_json

from matchspark.errors import InputError
from matchspark.jobs.ingest import get_rejected_lines
from matchspark.jobs.inputs import ELO, RANKINGS
from matchspark.operators import feature_refresh as refresh
from matchspark.operators import ranking_releases as releases
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.features import STANDARD_SPEC, FeatureSpec, build_features
from matchspark.operators.ratings import (
    RatingHistory,
    compact_elo_history,
    clean_elo,
    findable_elo,
)
from matchspark.operators.raw_lines import parse_ranking_lines
from matchspark.operators.updates import (
    WATERMARK_COLUMNS,
    apply_updates,
    create_empty_watermarks,
    get_upsert_rows,
    filter_new_updates,
)
from matchspark.sources.id_set import IdSet
from matchspark.sources.schemas import MATCH_FEATURES, MATCH_RESULTS, TEAM_ALIASES
from matchspark.sources.table_set import Change, NewTable, TableSet, Version
from matchspark.sources.tables import union_all
from matchspark.sources.workspace import create_lookup_table, write_scratch_table

RESULTS = MATCH_RESULTS.name
FEATURES = MATCH_FEATURES.name
ALIASES = TEAM_ALIASES.name
QUARANTINE = "ranking_quarantine"
ELO_QUARANTINE = "elo_quarantine"

# Metadata tables: the watermark (last applied update) of each changed match, the ranking files already ingested, and
# the original digest of each changed feature row.
_STAMPS = "result_stamps"
_DELIVERIES = "ranking_deliveries"
_ORIGINALS = "original_features"

_MATCH_KEY = ["match_id"]
_ELO_KEY = ["team", "elo_date", "rating_id"]
_QUARANTINE_SCHEMA = (
    "file_name string, line_no long, line string, reason string, content string"
)


class FeatureStore:
    """A snapshot of a feature store, as of when it was opened or last updated through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing store, raising ``InputError`` if there is none at ``path``."""
        self._tables = TableSet(spark, path)
        self._version = self._tables.current()
        if FEATURES not in self._version.tables:
            raise InputError(f"No feature store found at {path}. Create one first.")
        settings = dict(self._version.settings)
        self.spec = FeatureSpec(
            era_start=date.fromisoformat(settings.pop("era_start")), **settings
        )
        self.aliases = TeamAliases.from_table(self.read(ALIASES))

    @classmethod
    def create(
        cls,
        path: str,
        matches: DataFrame,
        ratings: RatingHistory,
        spec: FeatureSpec = STANDARD_SPEC,
    ) -> FeatureStore:
        """Create a store with the raw matches, ratings and their features. An existing store is opened unchanged.

        Raises:
            InputError: If the existing store uses a different feature spec.
        """
        spark = matches.sparkSession
        tables = TableSet(spark, path)
        if not (base_version := tables.current()).tables:
            features = build_features(matches, ratings, spec)
            empty_quarantine = spark.createDataFrame([], _QUARANTINE_SCHEMA).limit(0)
            initial_tables = {
                FEATURES: NewTable(features, _MATCH_KEY),
                ELO: NewTable(
                    compact_elo_history(ratings.elo),
                    _ELO_KEY,
                    index="team",
                    condense=findable_elo,
                ),
                ELO_QUARANTINE: NewTable(
                    _get_unparseable_elo_rows(ratings.elo), ["checksum"]
                ),
                RESULTS: NewTable(matches, _MATCH_KEY),
                RANKINGS: NewTable(
                    releases.rankings_to_history(ratings.rankings), releases.RELEASE_KEY
                ),
                ALIASES: NewTable(ratings.aliases.as_table(spark)),
                QUARANTINE: NewTable(
                    empty_quarantine, [*releases.DELIVERY_KEY, "line_no"]
                ),
                _DELIVERIES: NewTable(
                    empty_quarantine.select(*releases.DELIVERY_KEY),
                    releases.DELIVERY_KEY,
                ),
                _STAMPS: NewTable(create_empty_watermarks(spark), _MATCH_KEY),
                _ORIGINALS: NewTable(
                    refresh.compute_row_digests(features).limit(0), _MATCH_KEY
                ),
            }
            tables.commit(
                base_version,
                initial_tables,
                settings=asdict(spec) | {"era_start": spec.era_start.isoformat()},
            )
        store = cls(spark, path)
        if store.spec != spec:
            raise InputError(
                f"The store at {path} holds features of another kind: {store.spec}."
            )
        return store

    @property
    def version(self) -> int:
        """The version number, which counts the updates that changed the store."""
        return self._version.number

    def read(self, name: str = FEATURES) -> DataFrame:
        """Read a table from the store, the feature table by default."""
        return self._version.read(name)

    def features_with_state(self) -> DataFrame:
        """Return the feature table with each row's change ``state`` relative to the store's initial version."""
        return refresh.with_change_state(
            self.read(), write_scratch_table(self.read(_ORIGINALS))
        )

    def update(
        self,
        updates: DataFrame | None = None,
        ranking_lines: DataFrame | None = None,
        elo: DataFrame | None = None,
        aliases: TeamAliases | None = None,
    ) -> DataFrame | None:
        """Apply result updates, numbered ranking file lines, raw Elo rows and new aliases in a single commit.

        Only affected matches are recomputed, and only changed rows are written. Updates that are no newer than their
        match's watermark are ignored, as are files and Elo rows that were already ingested. Aliases fully overwrite
        the stored ones, so any entry they omit is deleted.

        Returns:
            The match sides that now use a row from the given ranking files, or ``None`` if no files were given.
        """
        pending = _PendingVersion(self._version, self.aliases, self.spec)
        if aliases is not None:
            pending.replace_aliases(aliases)
        incoming_rankings = (
            None if ranking_lines is None else pending.add_rankings(ranking_lines)
        )
        if updates is not None:
            pending.add_updates(updates)
        if elo is not None:
            pending.add_elo(elo)
        reranked_sides = (
            None
            if incoming_rankings is None
            else pending.sides_taking(incoming_rankings)
        )
        if pending.changes:
            self._version = self._tables.commit(
                self._version, pending.changes | pending.feature_changes(reranked_sides)
            )
        if ALIASES in pending.changes:
            self.aliases = aliases
        return reranked_sides

    def audit(self, repair: bool = False) -> DataFrame:
        """Return the matches whose stored features differ from a full rebuild of the store's inputs, with the reason.

        If ``repair`` is set, those rows are then corrected in a single commit.
        """
        ratings = RatingHistory(
            releases.history_to_rankings(self.read(RANKINGS)),
            self.read(ELO),
            self.aliases,
        )
        rebuilt = build_features(self.read(RESULTS), ratings, self.spec)
        discrepancies = write_scratch_table(
            refresh.find_discrepancies(self.read(), rebuilt)
        )
        if repair and not discrepancies.isEmpty():
            pending = _PendingVersion(self._version, self.aliases, self.spec)
            pending.rebuild(discrepancies)
            self._version = self._tables.commit(
                self._version, pending.feature_changes(None)
            )
        return discrepancies


class _PendingVersion:
    """An uncommitted store version: the staged ``changes`` to its inputs, and the inputs with those changes applied."""

    def __init__(self, base_version: Version, aliases: TeamAliases, spec: FeatureSpec):
        self.changes: dict[str, Change | NewTable] = {}
        self._stored = base_version
        self._aliases = aliases
        self._spec = spec
        self._matches = base_version.read(RESULTS)
        self._history = base_version.read(RANKINGS)
        self._stale_ids: list[DataFrame] = []
        self._revisions: list[DataFrame] = []
        # Form features for all stale matches, if already computed.
        self._stale_form: DataFrame | None = None
        self._old_aliases = aliases

    def rebuild(self, matches: DataFrame) -> None:
        """Mark these matches as stale, so their feature rows are rebuilt, or deleted if they should have none."""
        self._stale_ids.append(matches.select(_MATCH_KEY))
        self._stale_form = None

    def replace_aliases(self, aliases: TeamAliases) -> None:
        """Stage new aliases. Must be called first, because the other changes use them for team lookups."""
        old_aliases = self._stored.read(ALIASES)
        new_aliases = aliases.as_table(self._stored.spark)
        if (
            not old_aliases.subtract(new_aliases)
            .union(new_aliases.subtract(old_aliases))
            .isEmpty()
        ):
            self.changes[ALIASES] = NewTable(new_aliases)
            self._aliases = aliases

    def add_updates(self, updates: DataFrame) -> None:
        """Stage result updates. Must precede any other rebuild, because it caches form for the updated matches only."""
        new_updates = write_scratch_table(
            filter_new_updates(updates, self._stored.read(_STAMPS))
        )
        if not new_updates.isEmpty():
            self.changes[_STAMPS] = Change(new_updates.select(*WATERMARK_COLUMNS))
            self.changes[RESULTS] = Change(
                get_upsert_rows(new_updates, self._matches),
                new_updates.filter("withdrawn"),
            )
            affected_sides = write_scratch_table(
                refresh.find_affected_by_updates(
                    self._matches, new_updates, self._spec
                ).dropna(subset="side")
            )
            self._revisions.append(affected_sides.drop("team", "date"))
            self.rebuild(new_updates)
            self._stale_form = (
                IdSet(new_updates, *_MATCH_KEY)
                .keep(affected_sides)
                .drop(*_MATCH_KEY, "side")
                .distinct()
            )
            self._matches = apply_updates(self._matches, new_updates)

    def add_rankings(self, lines: DataFrame) -> DataFrame:
        """Stage new ranking files and return the valid rows of all given files, including those already ingested."""
        incoming_files = create_lookup_table(releases.summarize_ranking_files(lines))
        parsed = write_scratch_table(
            parse_ranking_lines(lines).join(incoming_files, "file_name")
        )
        new_files = create_lookup_table(
            incoming_files.join(
                self._stored.read(_DELIVERIES), incoming_files.columns, "left_anti"
            )
        )
        if not new_files.isEmpty():
            new_rows = releases.parsed_lines_to_history(
                parsed.join(new_files, "file_name", "left_semi")
            )
            superseded_rows = create_lookup_table(
                releases.find_superseded_rows(new_rows, self._history)
            )
            self.changes[_DELIVERIES] = Change(new_files)
            self.changes[QUARANTINE] = Change(
                get_rejected_lines(parsed).join(new_files, "file_name")
            )
            self.changes[RANKINGS] = Change(new_rows, superseded_rows)
            self._history = self._history.join(
                superseded_rows, list(releases.RELEASE_KEY), "left_anti"
            ).unionByName(new_rows)
        return releases.parsed_lines_to_history(parsed)

    def add_elo(self, elo: DataFrame) -> None:
        incoming_elo = write_scratch_table(clean_elo(elo))
        rejected_rows = _get_unparseable_elo_rows(incoming_elo).join(
            self._stored.read(ELO_QUARANTINE), "checksum", "left_anti"
        )
        if not rejected_rows.isEmpty():
            self.changes[ELO_QUARANTINE] = Change(rejected_rows)
        existing_ratings = self._ratings(incoming_elo.select("team"))
        valid_rows = (
            replace(existing_ratings, elo=incoming_elo.dropna(subset=_ELO_KEY))
            .reduced()
            .elo
        )
        new_rows = write_scratch_table(
            valid_rows.subtract(existing_ratings.elo.select(valid_rows.columns))
        )
        if not new_rows.isEmpty():
            self.changes[ELO] = Change(new_rows)
            self.rebuild(
                refresh.find_affected_by_elo(
                    self._matches, new_rows, existing_ratings, self._spec
                )
            )

    def sides_taking(self, rankings: DataFrame) -> DataFrame:
        return write_scratch_table(
            releases.sides_taking(
                rankings, self._history, self._matches, self._aliases, self._spec
            )
        )

    def feature_changes(self, reranked_sides: DataFrame | None) -> dict[str, Change]:
        """Compute feature changes: rebuild stale rows, and patch rows where only a side's form or ratings changed."""
        features = self._stored.read(FEATURES)
        upserts = features.limit(0)
        deletes = features.select(_MATCH_KEY).limit(0)
        original_digests = refresh.compute_row_digests(upserts)
        if revisions := self._all_revisions(reranked_sides):
            stale_ids = (
                write_scratch_table(union_all(self._stale_ids))
                if self._stale_ids
                else None
            )
            revised = write_scratch_table(
                refresh.apply_feature_revisions(features, revisions, stale_ids)
            )
            if not revised.filter(refresh.IS_REPEATED).isEmpty():
                self.rebuild(revised.filter(refresh.IS_REPEATED))
            revised = revised.filter(~col(refresh.IS_REPEATED))
            upserts = revised.drop(refresh.IS_REPEATED, refresh.OLD_DIGEST)
            original_digests = revised.select(
                *_MATCH_KEY, col(refresh.OLD_DIGEST).alias("digest")
            )
        if self._stale_ids:
            rebuild_ids = write_scratch_table(union_all(self._stale_ids).distinct())
            rebuilt = refresh.rebuild_match_features(
                self._matches,
                rebuild_ids,
                self._ratings_of_clean,
                self._spec,
                self._stale_form,
            )
            rebuilt = write_scratch_table(rebuilt)
            stored_digests = write_scratch_table(
                refresh.compute_stored_digests(
                    IdSet(rebuild_ids, *_MATCH_KEY).keep(features)
                )
            )
            upserts = upserts.unionByName(
                refresh.filter_changed_rows(rebuilt, stored_digests)
            )
            deletes = stored_digests.select(_MATCH_KEY).join(
                rebuilt, _MATCH_KEY, "left_anti"
            )
            original_digests = original_digests.unionByName(
                rebuild_ids.join(stored_digests, _MATCH_KEY, "left")
            )
        unrecorded_digests = original_digests.join(
            self._stored.read(_ORIGINALS), _MATCH_KEY, "left_anti"
        )
        return {
            FEATURES: Change(upserts, deletes),
            _ORIGINALS: Change(unrecorded_digests),
        }

    def _all_revisions(self, reranked_sides: DataFrame | None) -> list[DataFrame]:
        revisions = list(self._revisions)
        if RANKINGS in self.changes:
            revisions.append(releases.to_ranking_revisions(reranked_sides))
        if ALIASES in self.changes:
            affected_sides = refresh.find_affected_by_aliases(
                self._matches, self._old_aliases, self._aliases, self._spec
            )
            rating_revisions = refresh.recompute_side_ratings(
                write_scratch_table(affected_sides), self._ratings_of_clean, self._spec
            )
            revisions.append(write_scratch_table(rating_revisions))
        return revisions

    def _ratings_of_clean(self, teams: DataFrame | None) -> RatingHistory:
        if teams is None:
            return self._with_added_elo(self._history, self._stored.read(ELO))
        return self._ratings(create_lookup_table(self._aliases.lookup_names(teams)))

    def _ratings(self, team_names: DataFrame) -> RatingHistory:
        return self._with_added_elo(
            self._history.join(team_names, "team", "left_semi"),
            self._stored.rows_of(ELO, team_names),
        )

    def _with_added_elo(self, rankings: DataFrame, elo: DataFrame) -> RatingHistory:
        if ELO in self.changes:
            elo = elo.join(self.changes[ELO].rows, _ELO_KEY, "left_anti").unionByName(
                self.changes[ELO].rows
            )
        return RatingHistory(releases.history_to_rankings(rankings), elo, self._aliases)


def _get_unparseable_elo_rows(elo: DataFrame) -> DataFrame:
    """Return the cleaned Elo rows whose date could not be parsed, deduplicated and keyed by ``checksum``."""
    unparseable_rows = (
        elo.filter(col("elo_date").isNull()).drop("elo_date", "date_format").distinct()
    )
    return unparseable_rows.withColumn("checksum", md5(to_json(struct("*"))))
