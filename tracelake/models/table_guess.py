"""Predict the database table for crash reports that do not specify one.

The model is a decision list (Yarowsky, 1994). Each feature, such as a class in the stack trace, has
a rule with its most frequent table and a confidence. The highest-confidence matching rule gives the
prediction. Training is two aggregations and scoring one join, for any number of features and tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions import fields, text
from tracelake.functions.columns import most_frequent
from tracelake.operators.traces import deduplicate_reports

# Added to every training report, so its rule predicts the most frequent table overall.
_DEFAULT_FEATURE = "any"
# Smoothing pseudocount that lowers the confidence of features seen only once or twice.
_PRIOR_MISSES = 3


def train(reports: DataFrame) -> DataFrame:
    """Learn ``(clue, table_name, reliability)`` rules from the reports that have a table name."""
    features = F.array_append(_extract_features(), _DEFAULT_FEATURE)
    return (
        deduplicate_reports(reports, table_name=fields.table_name(), clues=features)
        .dropna(subset="table_name")
        .select("table_name", F.explode("clues").alias("clue"))
        .dropna(subset="clue")
        .groupBy("clue", "table_name")
        .count()
        .groupBy("clue")
        .agg(
            most_frequent(F.col("table_name"), F.col("count")).alias("table_name"),
            (F.max("count") / (F.sum("count") + _PRIOR_MISSES)).alias("reliability"),
        )
    )


def predict(reports: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(report_id, actual_table, predicted_table)``; predict null if there are no rules."""
    default_table = (
        rules.filter(F.col("clue") == _DEFAULT_FEATURE).select("table_name").scalar()
    )
    best_table = most_frequent(F.col("table_name"), F.col("reliability"))
    return (
        deduplicate_reports(
            reports, actual_table=fields.table_name(), clues=_extract_features()
        )
        .select("report_id", "actual_table", F.explode_outer("clues").alias("clue"))
        .join(rules, "clue", "left")
        .groupBy("report_id", "actual_table")
        .agg(best_table.alias("best"))
        .select(
            "report_id",
            "actual_table",
            F.coalesce("best", default_table).alias("predicted_table"),
        )
    )


def _extract_features() -> Column:
    feature_cols = {
        "error": F.coalesce(fields.error_class(), F.lit("")),
        "message": text.message_template(F.col("Error.Message")),
        "route": text.route(F.col("Request.Url")),
    }
    prefixed_features = F.array(
        *(F.concat(F.lit(f"{name} "), value) for name, value in feature_cols.items())
    )
    return F.array_union(
        prefixed_features, F.coalesce(fields.stack_frame_field("ClassName"), F.array())
    )
