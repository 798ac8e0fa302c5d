"""Codes, column names and default dates shared by all jobs.

In column names ``local`` is the home side and ``diff`` is home minus away.
"""

from datetime import date

# Outcome classes. Probabilities are always listed in this order.
DRAW, HOME_WIN, AWAY_WIN = 0, 1, 2
OUTCOME_CLASSES = (DRAW, HOME_WIN, AWAY_WIN)
PROBABILITY_COLUMNS = ("p_draw", "p_local", "p_away")

# The two sides of a match. Within a match, the home side sorts first.
HOME, AWAY = 0, 1

# League points for one match.
WIN_POINTS, DRAW_POINTS, LOSS_POINTS = 3, 1, 0

# Input features for every model, in order.
FEATURE_COLUMNS = (
    "diff_elo",
    "diff_avg_goals_for",
    "diff_avg_goals_against",
    "diff_avg_points",
    "diff_ranking",
    "diff_fifa_points",
    "ranking_local",
    "ranking_away",
    "change_local",
    "change_away",
)

# Feature table columns required for model training and evaluation.
MODEL_COLUMNS = (
    "match_id",
    "date",
    "home_score",
    "away_score",
    "result",
    *FEATURE_COLUMNS,
)

SEED = 45

# The feature table starts in 1993, when world rankings begin. Older matches are used only for form features.
ERA_START = date(1993, 1, 1)
# Candidate models are compared on matches from this date to the start of the tournament.
COMPARISON_CUTOFF = date(2023, 6, 1)
# The production model's settings are evaluated on matches on or after this date.
HOLDOUT_CUTOFF = date(2024, 1, 1)
# Matches between teams in the same group count as group fixtures on or after this date.
TOURNAMENT_START = date(2026, 5, 1)
# Final models are trained on all data before this date.
TRAINING_CUTOFF = date(2026, 6, 1)
