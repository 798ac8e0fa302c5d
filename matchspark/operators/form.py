"""Recent form: a team's mean goals and points over its last few matches.

All functions take matches whose team names are clean but not yet aliased.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    lag,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from matchspark.conventions import AWAY
from matchspark.errors import InputError
from matchspark.functions.outcomes import is_played, match_points
from matchspark.operators.matches import (
    APPEARANCE_ORDER,
    TEAM_COLUMNS,
    to_appearances,
    join_daily_metrics,
    with_differences,
    explode_sides,
)
from matchspark.operators.ordered import (
    top_n_per_group,
    with_position,
    with_lag_columns,
    with_rolling_means,
)
from matchspark.operators.skew import HotKeys
from matchspark.sources.id_set import prefilter_by_keys
from matchspark.sources.tables import union_all
from matchspark.sources.workspace import write_scratch_table

FORM_LENGTH = 3
LONG_FORM_LENGTH = 30

FORM_VALUES = ("goals_for", "goals_against", "points")
FORM_METRICS = tuple(f"avg_{name}" for name in FORM_VALUES)

# Running totals take four updates per row, and a sliding frame as many as it is long.
_MAX_SLIDING_LENGTH = 4


def compute_daily_form(
    matches: DataFrame, length: int = FORM_LENGTH, played_only: bool = False
) -> DataFrame:
    """Each team's form going into each of its match days.

    Form is the mean over the last ``length`` appearances of earlier days. Missing goals take a
    place but are skipped in the mean; with ``played_only`` such appearances take no place.
    """
    return aggregate_daily_form(
        get_last_daily_appearances(matches, length, played_only), length, played_only
    )


def get_last_daily_appearances(
    matches: DataFrame, length: int, played_only: bool
) -> DataFrame:
    """Each team's last ``length`` appearances of each day, the only ones that can reach a later day's form.

    They bound a window per team by the calendar, however busy the team is.
    """
    return _make_daily_limiter(length, played_only)(
        to_appearances(matches).drop("opponent")
    )


def get_bounded_appearances(
    matches: DataFrame, length: int, played_only: bool
) -> DataFrame:
    """The :func:`late_appearances` of teams that are too busy for one task, and all appearances of the others."""
    keep_late = _make_daily_limiter(length, played_only)
    rows = to_appearances(matches).drop("opponent")
    return HotKeys.of(matches, *([team] for team in TEAM_COLUMNS)).thin(
        rows, ["team"], keep_late
    )


def _make_daily_limiter(
    length: int, played_only: bool
) -> Callable[[DataFrame], DataFrame]:
    if length < 1:
        raise InputError(f"Form needs a length of at least 1, not {length}.")
    latest_first = [desc("match_id"), desc("side")]
    order = [_has_goals().desc(), *latest_first] if played_only else latest_first
    return lambda rows: top_n_per_group(rows, ["team", "date"], order, length)


def aggregate_daily_form(
    rows: DataFrame, length: int, played_only: bool, within: Sequence[str] = ()
) -> DataFrame:
    """Reduce all or the late appearances to :func:`daily_form`, keeping any columns added per team and day.

    ``within`` names columns that follow from the team and by which the rows are already partitioned.
    """
    # Worked out here, the points need not be carried through the shuffle.
    rows = rows.withColumn(
        "points", match_points(col("goals_for"), col("goals_against"))
    )
    of_team = Window.partitionBy("team", *within)
    played = _has_goals()
    in_time = of_team.orderBy(*APPEARANCE_ORDER)
    kept = rows.drop("team", *APPEARANCE_ORDER, *FORM_VALUES).columns
    if played_only:
        # The frame moves by the count of played appearances, which unplayed ones leave as it is.
        played_before = count_if(played).over(
            in_time.rowsBetween(Window.unboundedPreceding, -1)
        )
        rows = rows.withColumn("_played_before", played_before)
        between = of_team.orderBy("_played_before").rangeBetween
        values = [when(played, col(name)) for name in FORM_VALUES]
    else:
        between = in_time.rowsBetween
        values = [col(name) for name in FORM_VALUES]
    opens_day = (~lag("date").over(in_time).eqNullSafe(col("date"))).alias("_opens_day")
    means = (
        _trailing_mean(value, between, length).alias(metric)
        for value, metric in zip(values, FORM_METRICS)
    )
    return (
        rows.select("team", "date", opens_day, *means, *kept)
        .filter("_opens_day")
        .drop("_opens_day")
    )


def _trailing_mean(
    value: Column, between: Callable[[int, int], WindowSpec], length: int
) -> Column:
    """The mean of whole numbers over the ``length`` places before the row.

    A sliding frame is summed anew for every row, so a long one is taken as the difference of two running totals.
    """
    if length <= _MAX_SLIDING_LENGTH:
        return avg(value).over(between(-length, -1))
    earlier, outdated = (
        between(Window.unboundedPreceding, end) for end in (-1, -length - 1)
    )
    total = F.sum(value).over(earlier) - coalesce(F.sum(value).over(outdated), lit(0))
    return try_divide(total, count(value).over(earlier) - count(value).over(outdated))


def compute_affected_form(
    matches: DataFrame, versions: DataFrame, length: int, played_only: bool
) -> DataFrame:
    """The :func:`daily_form` of the days that changed matches fall on or reach, from one shuffle of their teams.

    ``matches`` hold the changes, and ``versions`` are the old and the new rows of the changed ones. Each version leaves
    a mark in its teams' timelines, which is out of reach once ``length`` appearances that count have followed it.
    """
    marks = write_scratch_table(
        explode_sides(versions).select("team", "date", "match_id")
    )
    rows = prefilter_by_keys(
        marks.select("team"), get_bounded_appearances(matches, length, played_only)
    )
    marks = marks.withColumns({"side": lit(AWAY + 1), "_marked_day": col("date")})
    in_time = Window.partitionBy("team").orderBy(*APPEARANCE_ORDER)
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    is_mark = col("_marked_day").isNotNull()
    since_mark = col("_counted") - F.max(when(is_mark, col("_counted"))).over(earlier)
    next_marked_day = expr("lead(_marked_day) IGNORE NULLS").over(in_time)
    timeline = (
        rows.unionByName(marks, allowMissingColumns=True)
        .withColumn(
            "_counted",
            count_if(_has_goals() if played_only else ~is_mark).over(earlier),
        )
        .withColumn(
            "_is_reached", (since_mark < length) | (next_marked_day == col("date"))
        )
        .filter(~is_mark)
        .drop("_counted", "_marked_day")
    )
    return (
        aggregate_daily_form(timeline, length, played_only)
        .filter("_is_reached")
        .drop("_is_reached")
    )


def _has_goals() -> Column:
    return col("goals_for").isNotNull() & col("goals_against").isNotNull()


def with_form(matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Add both sides' form before the match day, and the differences."""
    return with_differences(
        join_daily_metrics(matches, compute_daily_form(matches, length)), FORM_METRICS
    )


def compute_current_form(
    matches: DataFrame, earlier: DataFrame | None = None, length: int = FORM_LENGTH
) -> DataFrame:
    """The form of these matches' teams over their last ``length`` played matches, the newest included.

    A row keeps those appearances in ``recent``, so the result for ``earlier`` deliveries can be
    carried forward, whichever days the new matches fall on.
    """
    arrived = to_appearances(matches.filter(is_played()))
    counts = write_scratch_table(
        arrived.groupBy("team").agg(count("*").alias("played"))
    )
    newest = top_n_per_group(
        arrived, ["team"], [desc(name) for name in APPEARANCE_ORDER], length
    )
    parts = [
        counts,
        newest.select(
            "team", array(struct(*APPEARANCE_ORDER, *FORM_VALUES)).alias("recent")
        ),
    ]
    if earlier is not None:
        parts.append(earlier.join(counts, "team", "left_semi"))
    latest = F.slice(sort_array(flatten(collect_list("recent")), asc=False), 1, length)
    teams = (
        union_all(parts)
        .groupBy("team")
        .agg(F.sum("played").alias("played"), latest.alias("recent"))
    )
    recent = col("recent")
    means = {
        metric: aggregate(recent[name], lit(0.0), lambda total, value: total + value)
        / size(recent)
        for metric, name in zip(FORM_METRICS, FORM_VALUES)
    }
    return teams.withColumns({"last_date": recent[0]["date"], **means})


def build_match_log(matches: DataFrame) -> DataFrame:
    """Every appearance, numbered per team, with the goals and points of the team's previous one."""
    log = to_appearances(matches)
    return with_lag_columns(
        log, ["team"], APPEARANCE_ORDER, FORM_VALUES, number="appearance_no"
    ).select(*log.columns, "appearance_no", *(f"prev_{name}" for name in FORM_VALUES))


def legacy_form(matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Form as old feature files hold it, for comparison with them.

    The previous values are each team's own, but their rolling mean runs over all appearances in
    date order and so mixes teams.
    """
    sides = to_appearances(matches).drop("opponent")
    log = with_lag_columns(sides, ["team"], APPEARANCE_ORDER, FORM_VALUES).drop(
        *FORM_VALUES
    )
    means = {metric: f"prev_{name}" for metric, name in zip(FORM_METRICS, FORM_VALUES)}
    rolled = with_rolling_means(with_position(log, APPEARANCE_ORDER), means, length)
    return rolled.select("match_id", "side", "date", "team", "position", *FORM_METRICS)


def compute_legacy_daily_form(
    matches: DataFrame, length: int = FORM_LENGTH
) -> DataFrame:
    """:func:`legacy_form` in the shape of :func:`daily_form`: a team's first value of each day."""
    first_of_day = top_n_per_group(
        legacy_form(matches, length), ["team", "date"], ["position"]
    )
    return first_of_day.select("team", "date", *FORM_METRICS)
