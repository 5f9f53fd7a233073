"""Learned scores: order payment likelihood, sensor anomalies and login risk."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import scan
from tidemark.plans import orders, security, sensors
from tidemark.session import checkpoint_root
from tidemark.sources import read_table

# -- order payment ------------------------------------------------------------------------

PAY_WITHIN = 900


def order_attempts(order_log: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """Every ``create`` row with features and whether the order was paid within ``within`` seconds.

    ``paid_at`` is the first payment at or after creation; features are the
    UTC hour and weekday of creation and how many times the order was created
    before.
    """
    creates = order_log.filter(F.col("event_type") == "create").select(
        "order_id", F.col("seq").alias("create_seq"), F.col("event_time").alias("created_at")
    )
    pays = order_log.filter(F.col("event_type") == "pay").select("order_id", F.col("event_time").alias("pay_time"))
    first_pay = (
        creates.join(pays, "order_id", "left")
        .groupBy("order_id", "create_seq", "created_at")
        .agg(F.min(F.when(F.col("pay_time") >= F.col("created_at"), F.col("pay_time"))).alias("paid_at"))
    )
    span = scan.block_span(first_pay, "created_at")
    counted = scan.running_aggregate(first_pay, ["order_id"], ["created_at", "create_seq"], F.lit(1), "count",
                                     "_earlier", span, inclusive=False)
    hours = F.floor(F.col("created_at") / 3_600)
    return counted.select(
        "order_id",
        "create_seq",
        "created_at",
        "paid_at",
        (F.coalesce(F.col("paid_at") - F.col("created_at") < F.lit(within), F.lit(False))).cast("double").alias(
            "label"
        ),
        F.pmod(hours, F.lit(24)).cast("int").alias("hour"),
        F.pmod(F.floor(hours / 24) + 4, F.lit(7)).cast("int").alias("weekday"),  # 1970 began on a Thursday
        F.col("_earlier").cast("double").alias("earlier_creates"),
    )


def with_recent_receipts(attempts: DataFrame, receipt_log: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """``attempts`` with ``recent_receipts``, how busy the payment channels were just before creation.

    Receipts are counted per stretch of ``within`` seconds, and each order takes
    the last full stretch before it, so nothing after its creation is used.
    The value is the logarithm of one more than the count.
    """
    counts = receipt_log.where("event_time is not null").groupBy((F.floor(F.col("event_time") / within) + 1).alias("_slot")).agg(
        F.log1p(F.count(F.lit(1))).alias("_receipts")
    )
    joined = attempts.withColumn("_at", F.floor(F.col("created_at") / within)).join(counts, F.col("_at") == F.col("_slot"), "left")
    return joined.withColumn("recent_receipts", F.coalesce("_receipts", F.lit(0.0))).drop("_at", "_slot", "_receipts")


def payment_pipeline() -> Pipeline:
    encode = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["hour_vec", "weekday_vec", "earlier_creates", "recent_receipts"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[encode, assemble, model])


def delay_cdf(train: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """``(elapsed, cdf)``: share of in-time payments made within ``elapsed`` seconds of creation.

    One row per second of the bound, so its size is fixed by ``within``, not by the data.
    """
    spark = train.sparkSession
    paid = train.filter(F.col("label") == 1.0).select((F.col("paid_at") - F.col("created_at")).alias("delay"))
    hist = paid.groupBy("delay").agg(F.count(F.lit(1)).alias("n"))
    seconds = spark.range(0, within).withColumnRenamed("id", "elapsed")
    counted = seconds.join(F.broadcast(hist), seconds["elapsed"] == hist["delay"], "left").select(
        "elapsed", F.coalesce("n", F.lit(0)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy())
    running = F.sum("n").over(Window.partitionBy().orderBy("elapsed").rowsBetween(Window.unboundedPreceding, 0))
    return counted.select("elapsed", (running / F.greatest(total, F.lit(1))).alias("cdf"))


def fit_payment_model(attempts: DataFrame, as_of: int, within: int = PAY_WITHIN) -> tuple[PipelineModel, DataFrame]:
    """The model learned from creations whose outcome is known at ``as_of``, and their payment delays."""
    known = attempts.filter(F.col("created_at") + F.lit(within) <= F.lit(as_of))
    return payment_pipeline().fit(known), delay_cdf(known, within)


def order_payment_model(spark: SparkSession, folder: str, as_of: int | None = None, within: int = PAY_WITHIN) -> DataFrame:
    """Chance that each open order is still paid within 15 minutes of creation, learned from earlier orders.

    Orders are open at ``as_of``, by default the time of the newest order, if
    they were created in the 15 minutes before and are not yet paid.  A
    logistic regression gives the chance ``p`` that a new order is paid in
    time, from when it was created, how often it was created before and how
    many payment receipts came in just before.  Having survived ``e`` seconds
    unpaid, an order's chance is ``p * (1 - G(e)) / (1 - p * G(e))``, where
    ``G`` is the learned distribution of in-time payment delays.  Without
    orders there are no rows.
    """
    checkpoint_root(spark)
    attempts = order_attempts(orders.order_log(spark, folder), within)
    attempts = with_recent_receipts(attempts, read_table(spark, folder, "receipt_log"), within).checkpoint()
    if as_of is None:
        as_of = attempts.agg(F.max("created_at")).first()[0]
    if as_of is None:
        return attempts.select("order_id", "create_seq", "created_at", F.lit(0.0).alias("p_paid_in_time")).limit(0)
    model, delays = fit_payment_model(attempts, as_of, within)
    open_now = attempts.filter(
        (F.col("created_at") > F.lit(as_of - within))
        & (F.col("created_at") <= F.lit(as_of))
        & (F.col("paid_at").isNull() | (F.col("paid_at") > F.lit(as_of)))
    ).withColumn("elapsed", F.lit(as_of) - F.col("created_at"))
    with_cdf = model.transform(open_now).join(delays, "elapsed", "left")
    p, g = vector_to_array("probability")[1], F.coalesce(F.col("cdf"), F.lit(0.0))
    survived = p * (F.lit(1.0) - g) / F.greatest(F.lit(1.0) - p * g, F.lit(1e-12))
    return with_cdf.select("order_id", "create_seq", "created_at", survived.alias("p_paid_in_time"))


# -- sensor anomalies ------------------------------------------------------------------------

MAD_TO_SIGMA = 1.4826


def anomaly_scores(history: DataFrame, current: DataFrame, keys: list[str], col: str, k: float = 4.0,
                   floor: float = 0.1) -> DataFrame:
    """Readings of ``current`` more than ``k`` robust deviations from their key's ``history``.

    A key's normal behaviour is its median and median absolute deviation
    (scaled to a standard deviation, at least ``floor``), both from mergeable
    quantile summaries.  Keys unseen in ``history`` are not scored.
    """
    centre = history.groupBy(*keys).agg(F.percentile_approx(col, 0.5, 10_000).alias("expected"))
    spread = (
        history.join(centre, keys)
        .groupBy(*keys, "expected")
        .agg(F.percentile_approx(F.abs(F.col(col) - F.col("expected")), 0.5, 10_000).alias("_mad"))
        .select(*keys, "expected", F.greatest(F.col("_mad") * MAD_TO_SIGMA, F.lit(floor)).alias("scale"))
    )
    scored = current.join(spread, keys)
    score = F.abs(F.col(col) - F.col("expected")) / F.col("scale")
    return scored.withColumn("score", score).filter(F.col("score") > F.lit(k))


def sensor_anomaly_model(spark: SparkSession, folder: str, history_fraction: float = 0.8, k: float = 4.0
                         ) -> DataFrame:
    """Readings in the latest part of the log that deviate from their sensor's earlier behaviour."""
    valid = sensors.valid_readings(spark, folder).select("seq", "id", "ts", "value")
    cutoff = int(valid.approxQuantile("ts", [history_fraction], 0.001)[0])
    history = valid.filter(F.col("ts") <= F.lit(cutoff))
    current = valid.filter(F.col("ts") > F.lit(cutoff))
    return anomaly_scores(history, current, ["id"], "value", k).select(
        "seq", "id", "ts", "value", "expected", "scale", "score"
    )


# -- login risk ----------------------------------------------------------------------------------

#: What the risk is learned from; rates and ratios, so that logs of different length compare.
RISK_FEATURES = {
    "fail_ratio": F.col,
    "alert_ratio": lambda _: F.col("alert_pairs") / F.col("logins"),
    "daily_logins": lambda _: F.log1p(F.col("logins") / F.col("days")),
    "addresses": lambda _: F.log1p("distinct_ips"),
    "group": lambda _: F.log("group_size"),
}


def login_behaviour(logins: DataFrame) -> DataFrame:
    """Per user: logins, failures and their ratio, failure alerts, distinct addresses and accounts that share them."""
    per_user = logins.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count(F.when(F.col("event_type") == security.FAIL, 1)).alias("failures"),
    )
    ips = logins.where(F.col("ip").isNotNull()).select("user_id", "ip").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("distinct_ips")
    )
    alerts = security.failure_pairs(logins).groupBy("user_id").agg(F.count(F.lit(1)).alias("alert_pairs"))
    groups = security.account_groups(logins).select("user_id", "group_size")
    return per_user.join(ips, "user_id", "left").join(alerts, "user_id", "left").join(groups, "user_id", "left").select(
        "user_id",
        "logins",
        "failures",
        (F.col("failures") / F.col("logins")).alias("fail_ratio"),
        F.coalesce("alert_pairs", F.lit(0)).cast("bigint").alias("alert_pairs"),
        F.coalesce("distinct_ips", F.lit(0)).cast("bigint").alias("distinct_ips"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
    )


def risk_scores(logins: DataFrame) -> DataFrame:
    """Per user of a login log: behaviour and the chance of failure alerts in a time as long as half the log.

    A logistic regression learns from the first half of the logged time which
    behaviour came before alerts in the second half, and then scores the
    behaviour over the whole log.  A log without times, or whose first half is
    empty, has no rows.
    """
    first, last = logins.agg(F.min("event_time"), F.max("event_time")).first()
    if first is None or first == last:
        return login_behaviour(logins.limit(0)).withColumn("risk_score", F.lit(0.0))
    middle = (first + last) // 2
    earlier, later = logins.where(F.col("event_time") <= middle), logins.where(F.col("event_time") > middle)

    def prepared(behaviour: DataFrame, seconds: int) -> DataFrame:
        timed = behaviour.withColumn("days", F.lit(max(seconds, 1) / 86_400))
        named = timed.withColumns({f"_{name}": value(name) for name, value in RISK_FEATURES.items()})
        return VectorAssembler(inputCols=[f"_{name}" for name in RISK_FEATURES], outputCol="_features").transform(named)

    alerted = security.failure_pairs(later).select("user_id").distinct().withColumn("label", F.lit(1.0))
    known = prepared(login_behaviour(earlier), middle - first).join(alerted, "user_id", "left").fillna(0.0, ["label"])
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50).fit(known.checkpoint())
    behaviour = login_behaviour(logins)
    scored = model.transform(prepared(behaviour, last - first))
    return scored.select(*behaviour.columns, vector_to_array("probability")[1].alias("risk_score"))


def login_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: login behaviour and the learned chance of further failure alerts, between 0 and 1."""
    checkpoint_root(spark)
    return risk_scores(security.login_log(spark, folder))
