"""Small hand-built inputs with the awkward cases the reports must handle."""

import datetime as dt

from uptake.sources.schemas import FIRST_USE, PREDICTIONS

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).astimezone(UTC)


# Made up for the tests. One agent, nine repositories: a value on a threshold, a date that is
# February only in UTC, an empty month, a null sector, a null date, a
# repository without prediction, one without first use, an unknown code.
FIRST_USE_ROWS = [
    ("a/1", "solo", ts("2025-01-05T00:00:00+00:00")),
    ("a/2", "solo", ts("2025-01-31T23:30:00-05:00")),
    ("a/3", "solo", ts("2025-02-10T00:00:00+00:00")),
    ("a/4", "solo", ts("2025-04-01T00:00:00+00:00")),
    ("a/5", "solo", ts("2025-04-02T00:00:00+00:00")),
    ("a/6", "solo", None),
    ("a/7", "solo", ts("2025-05-01T00:00:00+00:00")),
    ("a/9", "solo", ts("2025-04-03T00:00:00+00:00")),
]
PREDICTION_ROWS = [
    ("a/1", "solo", "54", 0.9, None, None),
    ("a/2", "solo", "51", 0.8, None, None),
    ("a/3", "solo", "54", 0.95, None, None),
    ("a/4", "solo", "51", 0.7, None, None),
    ("a/5", "solo", None, 0.4, None, None),
    ("a/6", "solo", "54", None, None, None),
    ("a/8", "solo", "52", 0.75, None, None),
    ("a/9", "solo", "99", 0.5, None, None),
]


def edge_tables(spark):
    return (spark.createDataFrame(FIRST_USE_ROWS, FIRST_USE),
            spark.createDataFrame(PREDICTION_ROWS, PREDICTIONS))


def write_tables(spark, folder, first_use, predictions):
    first_use.coalesce(1).write.parquet(f"{folder}/first_use.parquet")
    predictions.coalesce(1).write.parquet(f"{folder}/predictions.parquet")
    return folder
