"""Purchase propensity prediction from a session's initial events."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.funnel import CART, PURCHASE, REMOVAL, WISHLIST, all_not_null
from shoptally.models import DEFAULT_CUTOFF
from shoptally.operators.counting import filter_by_event_type
from shoptally.operators.deliveries import deduplicate_events
from shoptally.operators.ranking import top_n_per_group
from shoptally.scratch import checkpoint
from shoptally.sources.tables import read_events

INITIAL_EVENT_COUNT = 3


def build_session_features(raw_events: DataFrame) -> DataFrame:
    """Return ``started_at``, ``features`` and ``purchased`` for sessions that reach three events without a purchase.

    Features use only those first three events. Redelivered events are deduplicated first.
    """
    event_columns = ["event_time", "event_type", "product_id", "category_id", "user_id"]
    is_valid = all_not_null("session_id", "event_time")
    events = checkpoint(
        deduplicate_events(raw_events, ["session_id", *event_columns], is_valid)
    )
    conversions = (
        filter_by_event_type(events, PURCHASE)
        .select("session_id", F.lit(True).alias("purchased"))
        .distinct()
    )
    initial_events = F.col("opening")
    has_early_purchase = F.exists(
        initial_events["event_type"], lambda event_type: event_type.eqNullSafe(PURCHASE)
    )
    return (
        top_n_per_group(
            events, ["session_id"], ["event_time", "event_id"], INITIAL_EVENT_COUNT
        )
        .groupBy("session_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", *event_columns))).alias(
                "opening"
            )
        )
        .filter((F.size(initial_events) == INITIAL_EVENT_COUNT) & ~has_early_purchase)
        .select(
            "session_id",
            initial_events[0]["event_time"].alias("started_at"),
            _features(initial_events).alias("features"),
        )
        .join(conversions, "session_id", "left")
        .fillna({"purchased": False})
    )


def _features(initial_events: Column) -> Column:
    """Encode event types, distinct product and category counts, login status and log duration as small integers."""
    first = initial_events[0]
    last = initial_events[INITIAL_EVENT_COUNT - 1]
    types = initial_events["event_type"]
    duration_seconds = F.unix_seconds(last["event_time"]) - F.unix_seconds(
        first["event_time"]
    )
    features = [
        *(
            types[step] == event_type
            for step in range(INITIAL_EVENT_COUNT)
            for event_type in (CART, REMOVAL, WISHLIST)
        ),
        F.array_contains(types, CART),
        F.size(F.array_distinct(initial_events["product_id"])),
        F.size(F.array_distinct(initial_events["category_id"])),
        last["user_id"].isNotNull(),
        F.floor(F.log1p(duration_seconds)),
    ]
    return F.array(*(F.coalesce(feature.cast("int"), F.lit(0)) for feature in features))


def predict_purchases(training: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``training`` and add a purchase ``probability`` to ``sessions``.

    Identical training examples are aggregated first, so the optimizer iterates over a few weighted rows
    instead of every session.
    """
    examples = checkpoint(
        training.groupBy(
            "features", F.col("purchased").cast("double").alias("label")
        ).count()
    )
    total_count, positive_count = (
        examples.agg(F.sum("count"), F.sum(F.col("count") * F.col("label")))
        .fillna(0)
        .first()
    )
    if positive_count in (0, total_count):
        return sessions.withColumn(
            "probability", F.lit((positive_count + 1) / (total_count + 2))
        )

    vector = array_to_vector(F.col("features"))
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    model = regression.fit(examples.withColumn("features", vector))
    predictions = model.transform(sessions.withColumn("features", vector))
    return predictions.withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted purchase probability and actual outcome for sessions starting at or after ``cutoff``."""
    sessions = checkpoint(build_session_features(read_events(spark, data_dir)))
    is_training = F.col("started_at") < cutoff
    predictions = predict_purchases(
        sessions.filter(is_training), sessions.filter(~is_training)
    )
    return predictions.select("session_id", "probability", "purchased")
