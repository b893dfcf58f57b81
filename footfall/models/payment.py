"""Payment prediction from the first seconds of a session."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    lit,
    log2,
    struct,
    when,
)

from footfall.functions.numbers import age_band
from footfall.models.classifier import fit_classifier
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize
from footfall.sessions.summary import latest_user, aggregate_session_spans
from footfall.sources.actions import action_type_conditions

FEATURE_WINDOW_SECONDS = 30


def extract_early_session_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each session's start time, `has_paid` label and features (`traits`).

    The features use only the first 30 seconds of actions and no order or payment columns.
    """
    action_conditions = action_type_conditions()
    labels = aggregate_session_spans(
        actions, bool_or(action_conditions["pay"]).alias("has_paid")
    )
    labels = materialize(labels.select("session_id", "start_second", "has_paid"))
    page_view = when(col("page_id").isNotNull(), struct("action_second", "page_id"))
    session_features = (
        join_lookup(actions, labels, "session_id")
        .filter(col("action_second") <= col("start_second") + FEATURE_WINDOW_SECONDS)
        .groupBy(*labels.columns)
        .agg(
            latest_user("action_second"),
            F.min(page_view)["page_id"].alias("entry_page"),
            F.max(page_view)["page_id"].alias("last_page"),
            collect_set(concat(lit("saw="), "page_id")).alias("pages"),
            _log2_bucket(F.count("*")).alias("steps"),
            _log2_bucket(count_if(action_conditions["search"])).alias("searches"),
            _log2_bucket(count_if(action_conditions["click"])).alias("clicks"),
        )
    )
    profiles = users.select("user_id", "sex", age_band(col("age")).alias("age_band"))
    scalar_cols = [
        "entry_page",
        "last_page",
        "steps",
        "searches",
        "clicks",
        "sex",
        "age_band",
    ]
    features = concat("pages", array(*[concat_ws("=", lit(c), c) for c in scalar_cols]))
    enriched = join_lookup(
        session_features, profiles, "user_id", "left", costly_facts=True
    )
    return enriched.select(*labels.columns, features.alias("traits"))


def _log2_bucket(count: Column) -> Column:
    return ceil(log2(count + 1))


def fit_payment_model(session_features: DataFrame) -> PipelineModel:
    """Fit a `has_paid` classifier. Feature hashing means unseen pages need no special handling."""
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=4096, binary=True
    )
    return fit_classifier(session_features, "has_paid", hashing_tf)
