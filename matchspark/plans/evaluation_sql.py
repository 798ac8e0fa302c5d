"""DuckDB SQL reference implementations of the evaluation queries."""

from matchspark.plans.common_sql import IS_PLAYED, VALID_LAMBDAS, VALID_PROBABILITIES
from matchspark.plans.features_sql import LABELLED_MATCHES
from matchspark.plans.forecasts_sql import (
    FORECAST_DECISIONS,
    MOST_LIKELY_OUTCOME,
    draw_rule_sql,
)

SETTLED_FORECASTS = f"""
SELECT *, {MOST_LIKELY_OUTCOME} AS predicted,
    -ln(least(greatest([p_draw, p_local, p_away][result + 1], 2 ** -52), 1 - 2 ** -52)) AS loss
FROM (SELECT DISTINCT * FROM forecast_log WHERE {VALID_PROBABILITIES}) JOIN ({LABELLED_MATCHES}) USING (match_id)
WHERE {IS_PLAYED}
"""

GOAL_RESIDUALS = f"""
SELECT *, score - expected AS residual
FROM (
    SELECT match_id, model, unnest(['local', 'away']) AS side, unnest([home_score, away_score]) AS score,
        unnest([lambda_local, lambda_away]) AS expected
    FROM (SELECT DISTINCT * FROM forecast_log WHERE {VALID_LAMBDAS}) JOIN match_results USING (match_id)
    WHERE home_score >= 0 AND away_score >= 0
)
"""

FORECAST_LEADERBOARD = f"""
SELECT model, count(*) AS n, count(*) FILTER (predicted = result) AS correct, correct / n AS accuracy,
    avg(loss) AS log_loss, row_number() OVER (ORDER BY accuracy DESC, model)::INT AS position
FROM ({SETTLED_FORECASTS})
GROUP BY model
"""

FORECAST_METRICS_BY_SEGMENT = f"""
SELECT model, year(date)::INT AS year, tournament_weight, count(*) AS n, avg((predicted = result)::INT) AS accuracy,
    avg(loss) AS log_loss, avg(p_draw) AS mean_p_draw, avg((result = 0)::INT) AS draw_share
FROM ({SETTLED_FORECASTS})
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model, code::VARCHAR AS label,
        coalesce(avg((result = code)::INT) FILTER (predicted = code), 0) AS precision,
        coalesce(avg((predicted = code)::INT) FILTER (result = code), 0) AS recall,
        CASE WHEN recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
        count(*) FILTER (result = code) AS support
    FROM (SELECT *, unnest(list_distinct([result, predicted])) AS code FROM ({SETTLED_FORECASTS}))
    GROUP BY model, code
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support), weighted_avg(f1, support),
    sum(support)::BIGINT
FROM classes
GROUP BY model
"""

CONFUSION_MATRIX = f"""
WITH calls AS (
    UNPIVOT (SELECT * FROM ({FORECAST_DECISIONS}) JOIN ({LABELLED_MATCHES}) USING (match_id) WHERE {IS_PLAYED})
    ON likeliest, margin_15, margin_12, rounded_goals INTO NAME rule VALUE called
)
SELECT model, rule, (cell // 3)::INT AS actual, (cell % 3)::INT AS predicted,
    count(*) FILTER (3 * result + called = cell) AS n
FROM (SELECT *, unnest(range(9)) AS cell FROM calls)
GROUP BY model, rule, cell
"""

DRAW_THRESHOLD_SWEEP = f"""
SELECT model, margin_pct::INT AS margin_pct, count(*) AS n, count(*) FILTER (called = result) AS correct,
    count(*) FILTER (called = 0) AS draws_called, count(*) FILTER (called = 0 AND result = 0) AS draws_hit,
    correct / n AS accuracy, row_number() OVER (PARTITION BY model ORDER BY correct DESC, margin_pct) = 1 AS best
FROM (
    SELECT *, {draw_rule_sql("margin_pct / 100")} AS called
    FROM (SELECT *, unnest(range(31)) AS margin_pct FROM ({SETTLED_FORECASTS}))
)
GROUP BY model, margin_pct
"""

ROC_CURVES = f"""
WITH steps AS (
    SELECT model, outcome, row_number() OVER downwards AS point, threshold,
        (sum(count(*) FILTER (result = outcome)) OVER downwards)::BIGINT AS tp,
        (sum(count(*) FILTER (result <> outcome)) OVER downwards)::BIGINT AS fp
    FROM (
        SELECT model, result, unnest([0, 1, 2]) AS outcome, unnest([p_draw, p_local, p_away]) AS threshold
        FROM ({SETTLED_FORECASTS})
    )
    GROUP BY model, outcome, threshold
    WINDOW downwards AS (PARTITION BY model, outcome ORDER BY threshold DESC)
)
SELECT *, tp / nullif(max(tp) OVER curve, 0) AS tpr, fp / nullif(max(fp) OVER curve, 0) AS fpr
FROM (SELECT * FROM steps UNION ALL SELECT DISTINCT model, outcome, 0, NULL, 0, 0 FROM steps)
WINDOW curve AS (PARTITION BY model, outcome)
"""

ROC_AUC = f"""
SELECT model, outcome, max(tp) AS positives, max(fp) AS negatives, sum(trapezoid) AS auc
FROM (
    SELECT *, (fpr - lag(fpr) OVER curve) * (tpr + lag(tpr) OVER curve) / 2 AS trapezoid
    FROM ({ROC_CURVES})
    WINDOW curve AS (PARTITION BY model, outcome ORDER BY point)
)
GROUP BY ALL
"""

GOAL_ERROR_METRICS = f"""
WITH errors AS (
    SELECT model, side, count(*) AS n,
        avg(2 * (CASE WHEN score = 0 THEN 0 ELSE score * ln(score / expected) END - residual)) AS poisson_deviance,
        avg(abs(residual)) AS mae, avg(residual ** 2) AS mse, sqrt(mse) AS rmse
    FROM ({GOAL_RESIDUALS})
    GROUP BY model, side
)
SELECT model, side, metric, n, value
FROM (UNPIVOT errors ON poisson_deviance, mae, mse, rmse INTO NAME metric VALUE value)
"""

RESIDUAL_HISTOGRAM = f"""
WITH ranged AS (
    SELECT model, side, residual,
        CASE WHEN min(residual) OVER series = max(residual) OVER series THEN 0.5 ELSE 0 END AS padding,
        min(residual) OVER series - padding AS lo, max(residual) OVER series + padding AS hi
    FROM ({GOAL_RESIDUALS})
    WINDOW series AS (PARTITION BY model, side)
)
SELECT model, side, bin::INT AS bin, lo, hi,
    count(*) FILTER (least(floor(15 * (residual - lo) / (hi - lo)), 14) = bin) AS n
FROM (SELECT *, unnest(range(15)) AS bin FROM ranged)
GROUP BY model, side, bin, lo, hi
"""

FORECAST_CALIBRATION = f"""
WITH scores AS (
    SELECT model, result, unnest([0, 1, 2]) AS outcome, unnest([p_draw, p_local, p_away]) AS score
    FROM ({SETTLED_FORECASTS})
),
placed AS (SELECT *, least(floor(10 * score), 9) = bin AS inside FROM (SELECT *, unnest(range(10)) AS bin FROM scores))
SELECT model, outcome, bin::INT AS bin, count(*) FILTER (inside) AS n,
    count(*) FILTER (inside AND result = outcome) AS hits, avg(score) FILTER (inside) AS mean_forecast,
    hits / nullif(n, 0) AS observed
FROM placed
GROUP BY model, outcome, bin
"""
