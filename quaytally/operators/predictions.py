"""Release prediction, arrival forecasting and anomaly detection based on historical shipments.

The models are lookup tables of means, fitted with aggregations and applied with joins. They scale
to millions of consignees because a model never has to fit in memory on a single machine.
"""

import math
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.functions.values import RELEASED, normalize_name
from quaytally.operators.containers import (
    ARRIVAL_HORIZON_DAYS,
    latest_containers,
    with_first_arrival,
)
from quaytally.operators.documents import get_latest_documents
from quaytally.operators.terminals import parse_events
from quaytally.schemas import (
    DECLARATION_TEXTS,
    DETAIL_READS,
    LEDGER_ROWS,
    TERMINAL_EVENTS,
    WINDOW,
)

# Forecast weights decay exponentially by week. Volume tracks the last few weeks and weekday
# seasonality about half a year, so outlier dates from other decades have negligible weight. Each
# terminal's seasonality is shrunk towards that of all terminals, with POOLED_ARRIVALS as the
# prior weight.
VOLUME_DECAY = 0.7
PATTERN_DECAY = 0.97
POOLED_ARRIVALS = 1_000
BASELINE_DAYS = 28

# Anomaly detection uses declarations of the same type as a prior, weighted as PRIOR_DECLARATIONS
# of the consignee's own. MIN_SPREAD is a floor on the log-scale standard deviation, so that two
# containers are not flagged as an outlier after many single-container declarations.
PRIOR_DECLARATIONS = 10
MIN_SPREAD = 0.25
MAX_DEVIATIONS = 3.5
MIN_WEEKDAY_SHARE = 0.005


def predict_unreleased(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = date(2024, 3, 4),
) -> DataFrame:
    """Predict the probability that each declaration from `first_day` onward stays unreleased.

    The model is trained on earlier declarations. Writes `unreleased_model`, and
    `unreleased_quality` with evaluation metrics on the labelled holdout declarations.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    detail_reads = spark.read.schema(DETAIL_READS).parquet(
        f"{data_dir}/detail_reads.parquet"
    )

    label = (~F.col("release_status").eqNullSafe(RELEASED)).cast("bigint")
    labels = (
        get_latest_documents(detail_reads)
        .filter(F.col("reject_reason").isNull())
        .select("reference_number", label.alias("label"))
    )
    declarations = (
        build_declaration_features(ledger)
        .join(labels, "reference_number", "left")
        .checkpoint()
    )
    is_train = F.col("creation_date") < F.lit(first_day)

    features = ["kind", "size", "party"]
    train_df = declarations.filter(is_train & F.col("label").isNotNull())
    model = fit_additive_model(
        train_df, F.col("label"), features, default=0.5, prior_weight=20
    )
    model_path = reserve_next_version(spark, f"{output_dir}/unreleased_model")
    model.write.parquet(model_path)

    saved_model = spark.read.schema(model.schema).parquet(model_path)
    probability = F.least(F.greatest("prediction", F.lit(0.01)), F.lit(0.99))
    predictions = (
        apply_additive_model(declarations.filter(~is_train), saved_model, features)
        .select("reference_number", "label", probability.alias("probability"))
        .checkpoint()
    )

    holdout_df = predictions.filter(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        holdout_df
    )
    metrics = holdout_df.agg(
        F.count("*").alias("labelled"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
    )
    metrics.write.parquet(
        reserve_next_version(spark, f"{output_dir}/unreleased_quality")
    )
    return predictions


def predict_arrival_lag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = date(2024, 3, 4),
) -> DataFrame:
    """Predict the minutes until container arrival for each declaration from `first_day` onward.

    Lags are skewed, so the target is log-transformed. Writes `arrival_lag_model`, and
    `arrival_lag_quality` with the mean absolute error of the model and of a median baseline.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    features = ["kind", "weekday", "party"]
    lag = F.col("lag_minutes")
    declared_containers = (
        build_declaration_features(ledger)
        .join(latest_containers(texts), "reference_number")
        .filter(F.col("container_number") != "")
    )
    shipments = (
        with_first_arrival(declared_containers, parse_events(raw_events))
        .select("reference_number", "creation_date", *features, "lag_minutes")
        .checkpoint()
    )
    is_train = F.col("creation_date") < F.lit(first_day)

    train_df = shipments.filter(is_train & lag.isNotNull())
    default_log_lag = math.log1p(2 * 24 * 60)
    model = fit_additive_model(
        train_df, F.log1p(lag), features, default=default_log_lag, prior_weight=5
    )
    model_path = reserve_next_version(spark, f"{output_dir}/arrival_lag_model")
    model.write.parquet(model_path)

    saved_model = spark.read.schema(model.schema).parquet(model_path)
    max_lag_minutes = F.lit(ARRIVAL_HORIZON_DAYS * 24 * 60.0)
    predicted_minutes = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), max_lag_minutes
    )
    predictions = (
        apply_additive_model(shipments.filter(~is_train), saved_model, features)
        .select(
            "reference_number",
            "lag_minutes",
            predicted_minutes.alias("predicted_minutes"),
        )
        .checkpoint()
    )

    median_lag = train_df.agg(F.percentile_approx(lag, 0.5)).first()[0]
    metrics = predictions.agg(
        F.count(lag).alias("arrived"),
        F.avg(F.abs(lag - F.col("predicted_minutes"))).alias("mean_error"),
        F.avg(F.abs(lag - F.lit(median_lag))).alias("baseline_mean_error"),
    )
    metrics.write.parquet(
        reserve_next_version(spark, f"{output_dir}/arrival_lag_quality")
    )
    return predictions


def build_declaration_features(ledger: DataFrame) -> DataFrame:
    """Build non-null categorical features for each declaration from its earliest ledger row.

    `kind` is the declaration type and `party` the normalized consignee name. `size` buckets the
    container count by powers of two: none, 1, 2, up to 4, up to 8 and so on.
    """
    fields = F.struct(
        "document_declaration_type",
        "consignee",
        "number_of_containers",
        "creation_date",
    )
    size_bucket = F.zeroifnull(F.ceil(F.log2("number_of_containers")) + 1)
    return (
        ledger.groupBy("reference_number")
        .agg(F.min_by(fields, F.struct(*WINDOW)).alias("leading"))
        .select("reference_number", "leading.*")
        .withColumns(
            {
                "kind": F.coalesce("document_declaration_type", F.lit("")),
                "size": size_bucket.cast("string"),
                "weekday": F.dayname("creation_date"),
                "party": F.coalesce(normalize_name(F.col("consignee")), F.lit("")),
            }
        )
    )


def fit_additive_model(
    train_df: DataFrame,
    target: Column,
    features: list[str],
    default: float,
    prior_weight: float,
) -> DataFrame:
    """Fit an additive model and return it as rows of `trait` (feature name), `value` and `effect`.

    The `base` row is the intercept: the target mean, or `default` if there is no training data.
    Features are fitted in order, each on the residuals of the previous ones. An effect is the mean
    residual smoothed with `prior_weight` zero-residual examples, shrinking rare values towards zero.
    """
    # Pre-aggregate by feature combination so that the steps below process each one only once.
    groups = (
        train_df.groupBy(*features)
        .agg(F.count("*").alias("examples"), F.avg(target).alias("residual"))
        .checkpoint()
    )
    residual_sum = F.sum(F.col("residual") * F.col("examples"))
    count = F.sum("examples")
    mean = F.coalesce(residual_sum / count, F.lit(default))
    model = groups.agg(
        F.lit("base").alias("trait"), F.lit("").alias("value"), mean.alias("effect")
    )
    groups = groups.withColumn("residual", F.col("residual") - model.first().effect)
    for feature in features:
        effect = residual_sum / (count + prior_weight)
        effects = groups.groupBy(feature).agg(effect.alias("effect")).checkpoint()
        model = model.union(effects.select(F.lit(feature), feature, "effect"))
        groups = (
            groups.join(effects, feature)
            .withColumn("residual", F.col("residual") - F.col("effect"))
            .drop("effect")
        )
    return model


def apply_additive_model(
    df: DataFrame, model: DataFrame, features: list[str]
) -> DataFrame:
    """Add a `prediction` column using a model from `fit_additive_model`.

    Feature values not seen in training contribute zero.
    """
    prediction = F.lit(model.filter(F.col("trait") == "base").first().effect)
    for feature in features:
        effects = model.filter(F.col("trait") == feature).select(
            F.col("value").alias(feature), F.col("effect").alias(f"{feature}_effect")
        )
        df = df.join(effects, feature, "left")
        prediction += F.zeroifnull(f"{feature}_effect")
    return df.withColumn("prediction", prediction)


def forecast_terminal_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = date(2024, 3, 18),
    days: int = 14,
) -> DataFrame:
    """Forecast each terminal's daily arrivals from `first_day` onward, using only earlier data.

    A terminal's recent weekly volume is distributed according to its weekday seasonality. Writes
    `arrival_forecast_quality` with the total absolute error of the forecast and of a four-week
    mean baseline.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    daily_arrivals = (
        parse_events(raw_events)
        .filter(F.col("is_arrival"))
        .groupBy("terminal", F.col("event_ts").cast("date").alias("arrival_date"))
        .agg(F.count_distinct("container_number", "event_ts").alias("arrivals"))
        .checkpoint()
    )

    # Weeks count backwards from the day before the forecast. For a new terminal, normalize the
    # weights over only the weeks it has been open, estimated as twice the mean age of its arrivals.
    age_days = F.datediff(F.lit(first_day), "arrival_date") - 1
    age_weeks = F.floor(age_days / 7)
    weekday = F.weekday("arrival_date")
    weighted_arrivals = F.col("arrivals") * F.pow(PATTERN_DECAY, age_weeks)
    weeks_open = (
        2
        * F.zeroifnull(
            F.try_divide(F.sum(weighted_arrivals * age_weeks), F.sum(weighted_arrivals))
        )
        + 1
    )
    total_weight = (1 - F.pow(VOLUME_DECAY, weeks_open)) / (1 - VOLUME_DECAY)
    volume = F.sum(F.col("arrivals") * F.pow(VOLUME_DECAY, age_weeks)) / total_weight
    baseline = (
        F.sum(F.when(age_days < BASELINE_DAYS, F.col("arrivals")).otherwise(0))
        / BASELINE_DAYS
    )
    weekday_totals = [
        F.sum(F.when(weekday == day, weighted_arrivals).otherwise(0))
        for day in range(7)
    ]
    terminal_stats = (
        daily_arrivals.filter(age_days >= 0)
        .groupBy("terminal")
        .agg(
            volume.alias("weekly_volume"),
            F.sum(weighted_arrivals).alias("history"),
            F.array(*weekday_totals).alias("by_weekday"),
            baseline.alias("baseline"),
        )
    )

    weekday_arrivals = F.col("by_weekday")[weekday]
    date_window = Window.partitionBy("arrival_date")
    pooled_share = (F.sum(weekday_arrivals).over(date_window) + 1) / (
        F.sum("history").over(date_window) + 7
    )
    share = (weekday_arrivals + POOLED_ARRIVALS * pooled_share) / (
        F.col("history") + POOLED_ARRIVALS
    )
    forecasts = (
        terminal_stats.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .withColumn("arrival_date", F.date_add(F.lit(first_day), "days_ahead"))
        .withColumn("forecast", F.col("weekly_volume") * share)
        .join(daily_arrivals, ["terminal", "arrival_date"], "left")
        .fillna({"arrivals": 0})
        .checkpoint()
    )

    metrics = forecasts.agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum(F.abs(F.col("arrivals") - F.col("forecast"))).alias("total_error"),
        F.sum(F.abs(F.col("arrivals") - F.col("baseline"))).alias(
            "baseline_total_error"
        ),
    )
    metrics.write.parquet(
        reserve_next_version(spark, f"{output_dir}/arrival_forecast_quality")
    )
    return forecasts.select("terminal", "arrival_date", "arrivals", "forecast")


def unusual_declarations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag declarations whose container count, quantity or weekday is anomalous for the consignee.

    Profiles store counts and sums, which allows exact leave-one-out scoring: a declaration is
    excluded from its consignee's statistics so that it cannot mask its own anomaly. Declarations of
    the same type act as a prior for consignees with little history. Writes `party_profiles` and
    `kind_profiles`, and returns the flagged declarations with their scores and `reasons`.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    detail_reads = spark.read.schema(DETAIL_READS).parquet(
        f"{data_dir}/detail_reads.parquet"
    )

    digits = F.replace(
        F.regexp_extract("quantity", r"\A\s*([0-9][0-9,]*)", 1), F.lit(",")
    )
    quantities = get_latest_documents(detail_reads).select(
        "reference_number",
        F.nullif(digits, F.lit("")).try_cast("bigint").alias("packages"),
    )
    declarations = (
        build_declaration_features(ledger)
        .join(quantities, "reference_number", "left")
        .checkpoint()
    )

    measures = {
        "containers": F.log1p("number_of_containers"),
        "packages": F.log1p("packages"),
    }
    weekday = F.weekday("creation_date")
    profile = F.struct(
        F.count("*").alias("count"),
        F.array(*(F.count_if(weekday == day) for day in range(7))).alias("weekdays"),
        *(
            F.struct(
                F.count(value).alias("count"),
                F.sum(value).alias("sum"),
                F.sum(value**2).alias("squares"),
            ).alias(name)
            for name, value in measures.items()
        ),
    )
    enriched = declarations
    for feature in ("party", "kind"):
        profiles = declarations.groupBy(feature).agg(profile.alias(f"of_{feature}"))
        profiles_path = reserve_next_version(spark, f"{output_dir}/{feature}_profiles")
        profiles.write.parquet(profiles_path)
        enriched = enriched.join(
            spark.read.schema(profiles.schema).parquet(profiles_path), feature
        )

    # Each mean combines the consignee's other declarations with the prior for the declaration type.
    scores = {}
    for name, value in measures.items():
        party_stats = F.col("of_party")[name]
        kind_stats = F.col("of_kind")[name]
        weight = party_stats["count"] - 1 + PRIOR_DECLARATIONS
        prior_scale = F.try_divide(F.lit(PRIOR_DECLARATIONS), kind_stats["count"])
        mean = (party_stats["sum"] - value + prior_scale * kind_stats["sum"]) / weight
        mean_square = (
            party_stats["squares"] - value**2 + prior_scale * kind_stats["squares"]
        ) / weight
        stddev = F.sqrt(F.greatest(mean_square - mean**2, F.lit(MIN_SPREAD**2)))
        scores[f"{name}_deviations"] = (value - mean) / stddev
    kind_share = F.col("of_kind.weekdays")[weekday] / F.col("of_kind.count")
    smoothed_count = (
        F.col("of_party.weekdays")[weekday] - 1 + PRIOR_DECLARATIONS * kind_share
    )
    scores["weekday_share"] = smoothed_count / (
        F.col("of_party.count") - 1 + PRIOR_DECLARATIONS
    )

    reasons = F.concat_ws(
        ",",
        F.when(F.col("number_of_containers") < 0, "negative_container_count"),
        F.when(F.abs("containers_deviations") > MAX_DEVIATIONS, "container_count"),
        F.when(F.abs("packages_deviations") > MAX_DEVIATIONS, "quantity"),
        F.when(F.col("weekday_share") < MIN_WEEKDAY_SHARE, "weekday"),
    )
    return (
        enriched.withColumns(scores)
        .select(
            "reference_number",
            "consignee",
            "creation_date",
            "number_of_containers",
            "packages",
            (F.col("of_party.count") - 1).alias("other_declarations"),
            *scores,
            reasons.alias("reasons"),
        )
        .filter(F.col("reasons") != "")
    )
