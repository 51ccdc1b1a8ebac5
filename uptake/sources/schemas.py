"""Declared schemas of every input table.

Inputs are normalised to these on read (see ``uptake.sources.tables``):
columns are cast, ordered, and a missing required column fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FIRST_USE = _schema(("nwo", S), ("agent", S), ("first_use_date", TS))

PREDICTIONS = _schema(
    ("nwo", S), ("agent", S), ("predicted_naics", S), ("confidence", D),
    ("repo_description", S), ("repo_topics", T.ArrayType(S)),
)

LEGACY_FIRST_USE = _schema(("repo_nwo", S), ("agent", S), ("first_agent_commit", S))

ACTIVITY = _schema(
    ("activity_id", L), ("nwo", S), ("kind", S), ("ts", TS), ("author", S),
    ("head_branch", S), ("message", S), ("ingested_at", TS),
)

REPOSITORIES = _schema(
    ("nwo", S), ("repo_description", S), ("repo_topics", T.ArrayType(S)),
    ("language", S), ("created_at", TS), ("stars", L), ("readme", S), ("collected_at", TS),
)

DETECTION_RULES = _schema(
    ("rule_id", L), ("agent", S), ("kind", S), ("field", S), ("match", S),
    ("pattern", S), ("counts_for_first_use", B), ("ignore_case", B),
)

REVIEWS = _schema(
    ("review_id", L), ("agent", S), ("activity_id", L), ("is_correct", B),
    ("reviewer", S), ("reviewed_at", TS),
)

VERIFIED_LABELS = _schema(("nwo", S), ("true_naics", S), ("label_set", S), ("labeled_at", TS))

CLASS_SCORES = _schema(
    ("nwo", S), ("model_version", S), ("scored_at", TS), ("logits", T.ArrayType(D)),
)

SCHEMAS: dict[str, T.StructType] = {
    "first_use": FIRST_USE,
    "predictions": PREDICTIONS,
    "legacy_first_use": LEGACY_FIRST_USE,
    "activity": ACTIVITY,
    "repositories": REPOSITORIES,
    "detection_rules": DETECTION_RULES,
    "reviews": REVIEWS,
    "verified_labels": VERIFIED_LABELS,
    "class_scores": CLASS_SCORES,
}

# Columns that may be absent from an input and then read as null.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "predictions": ("confidence",),
    "reviews": ("reviewer", "reviewed_at"),
}

# One exported cumulative document per agent.
INDUSTRY_SERIES = T.StructType([
    T.StructField("code", S), T.StructField("name", S), T.StructField("color", S),
    T.StructField("values", T.ArrayType(L)), T.StructField("monthly", T.ArrayType(L)),
])
CUMULATIVE_DOCUMENT = T.StructType([
    T.StructField("months", T.ArrayType(S)),
    T.StructField("industries", T.ArrayType(INDUSTRY_SERIES)),
    T.StructField("total_repos", L),
])
