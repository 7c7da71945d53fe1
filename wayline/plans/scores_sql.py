"""DuckDB reference queries for the classifier evaluation plans."""

_FORECASTS = "(SELECT *, depdelay >= 40 AS is_late FROM delay_scores WHERE isfinite(score) AND isfinite(depdelay))"


def _rank_sum_auc(forecasts: str, group_by: str) -> str:
    """Build a subquery that computes ROC AUC from the Mann-Whitney U statistic, using average ranks for ties."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (is_late) AS late, count(*) FILTER (NOT is_late) AS not_late,
            (sum(mean_rank) FILTER (is_late) - late * (late + 1) / 2) / nullif(late * not_late, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
            FROM {forecasts})
        GROUP BY {group_by})"""


DELAY_CONFUSION_METRICS = f"""
    SELECT model, count(*) AS n,
        avg((score <= 0.5 AND NOT is_late)::INTEGER) AS true_pos,
        avg((score > 0.5 AND is_late)::INTEGER) AS true_neg,
        avg((score <= 0.5 AND is_late)::INTEGER) AS false_pos,
        avg((score > 0.5 AND NOT is_late)::INTEGER) AS false_neg,
        true_pos / nullif(true_pos + false_pos, 0) AS precision_value,
        true_pos / nullif(true_pos + false_neg, 0) AS recall_value,
        2 * precision_value * recall_value / nullif(precision_value + recall_value, 0) AS f_measure,
        true_pos + true_neg AS accuracy,
        false_pos + false_neg AS ratio_wrong
    FROM {_FORECASTS}
    GROUP BY model
"""

DELAY_AUC_EXACT = f"SELECT * FROM {_rank_sum_auc(_FORECASTS, 'model')}"

DELAY_ROC_CURVE = f"""
    SELECT DISTINCT model, score AS threshold,
        count(*) FILTER (is_late) OVER at_or_above AS hits,
        count(*) FILTER (NOT is_late) OVER at_or_above AS false_alarms,
        hits / nullif(count(*) FILTER (is_late) OVER (PARTITION BY model), 0) AS tpr,
        false_alarms / nullif(count(*) FILTER (NOT is_late) OVER (PARTITION BY model), 0) AS fpr
    FROM {_FORECASTS}
    WINDOW at_or_above AS (PARTITION BY model ORDER BY score DESC)
"""

DELAY_ALERT_THRESHOLDS = f"""
    SELECT * FROM ({DELAY_ROC_CURVE}) WHERE tpr - fpr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY tpr - fpr DESC, threshold DESC) = 1
"""

DELAY_SCORE_CALIBRATION = f"""
    SELECT model, len([step FOR step IN range(1, 10) IF score >= step / 10])::INTEGER AS band, count(*) AS n,
        avg(score) AS mean_score, avg(is_late::INTEGER) AS observed
    FROM {_FORECASTS} GROUP BY ALL
"""

_FORECASTS_WITH_CARRIER = f"""(
    SELECT * FROM {_FORECASTS} JOIN (SELECT _id, min(carrier) AS carrier FROM flights GROUP BY _id) USING (_id)
    WHERE carrier IS NOT NULL)"""
BEST_MODEL_BY_CARRIER = f"""
    SELECT carrier, model, late + not_late AS n, auc,
        auc IS NOT NULL AND row_number() OVER (PARTITION BY carrier ORDER BY auc DESC NULLS LAST, model) = 1
            AS is_best
    FROM {_rank_sum_auc(_FORECASTS_WITH_CARRIER, "carrier, model")}
"""
