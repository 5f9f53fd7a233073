"""The streaming jobs.

Each job reads its log as a stream of landed Parquet files from ``folder``
(see :func:`tidemark.sources.tables.stream_table`), runs until it has caught
up with everything landed, and returns its result table read back.  ``work``
holds the checkpoint and the output; calling a job again with the same
``work`` goes on from there with whatever has landed since.

A stop never ends the input.  Jobs with open windows, attempts or deadlines
take ``ended``: by default the returned table reports them as they would stand
if nothing more arrived, without touching the saved state; with
``ended=False`` it holds only what is settled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates
from tidemark.operators.filters import split_by_threshold
from tidemark.plans import ingest, orders, sensors, traffic
from tidemark.session import work_dir
from tidemark.sources.kafka import decode_records
from tidemark.sources.tables import stream_table
from tidemark.streaming import processors, runner
from tidemark.streaming.attempts import find_attempts, rows_by_window, run_attempts
from tidemark.streaming.process import run_processor


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or work_dir(spark, name)


def _readings(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    """The live readings whose value is a number."""
    return stream_table(spark, folder, "sensor_readings", max_files).filter(sensors.valid_value())


# -- running totals kept as state tables ----------------------------------------------


def stream_word_count(spark: SparkSession, folder: str, work: str | None = None,
                      max_files_per_trigger: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Word totals maintained from landed lines; each micro-batch upserts the words it changed.

    ``lines`` is the stream to count, with a text column ``line``, such as
    text files read by :func:`tidemark.sources.text.stream_lines`; by default
    the stored lines are read as a stream of files.
    """
    if lines is None:
        lines = stream_table(spark, folder, "text_lines", max_files_per_trigger)
    return runner.keep_table(aggregates.word_count(lines, "line", " "), ["word"], _work(spark, "stream_word_count", work))


def stream_ad_clicks(spark: SparkSession, folder: str, work: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks per (province, ad) maintained from the click stream as an upserted table."""
    keys = ["province", "ad_id"]
    clicks = stream_table(spark, folder, "ad_click_log", max_files_per_trigger)
    return runner.keep_table(aggregates.count_by(clicks, keys, "clicks"), keys, _work(spark, "stream_ad_clicks", work))


def stream_app_channel_counts(spark: SparkSession, folder: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Live app events per (channel, behaviour), upserted per micro-batch."""
    keys = ["channel", "behavior"]
    apps = stream_table(spark, folder, "app_log", max_files_per_trigger)
    return runner.keep_table(aggregates.count_by(apps, keys, "events"), keys,
                             _work(spark, "stream_app_channel_counts", work))


def sensor_latest_state(spark: SparkSession, folder: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each sensor's latest reading by event time (late rows never overwrite newer ones) and its count."""
    latest = _readings(spark, folder, max_files_per_trigger).groupBy("id").agg(
        F.max_by(F.struct("ts", "value", "seq"), F.struct("ts", "seq")).alias("_r"),
        F.count(F.lit(1)).alias("readings"),
    )
    table = runner.keep_table(latest, ["id"], _work(spark, "sensor_latest_state", work))
    return table.select("id", "_r.ts", "_r.value", "_r.seq", "readings")


def order_current_state(spark: SparkSession, folder: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each order's latest event by event time (ties: larger seq) and its event count, upserted per batch."""
    latest = stream_table(spark, folder, "order_log", max_files_per_trigger).groupBy("order_id").agg(
        F.max_by(F.struct("event_type", "tx_id", "event_time", "seq"), F.struct("event_time", "seq")).alias("_r"),
        F.count(F.lit(1)).alias("events"),
    )
    table = runner.keep_table(latest, ["order_id"], _work(spark, "order_current_state", work))
    return table.select("order_id", "_r.event_type", "_r.tx_id", "_r.event_time", F.col("_r.seq").alias("last_seq"), "events")


def stream_page_views(spark: SparkSession, folder: str, work: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Live page-view total and exact distinct visitors, kept as one row per visitor."""
    views = stream_table(spark, folder, "user_behavior", max_files_per_trigger).filter(F.col("behavior") == "pv")
    visitors = runner.keep_table(aggregates.count_by(views, ["user_id"], "views"), ["user_id"],
                                 _work(spark, "stream_page_views", work))
    return visitors.agg(F.coalesce(F.sum("views"), F.lit(0)).alias("page_views"),
                        F.count("user_id").alias("unique_visitors"))


# -- event-time windows -------------------------------------------------------------------


def stream_tumbling_sum(spark: SparkSession, folder: str, work: str | None = None,
                        max_files_per_trigger: int | None = None, ended: bool = True,
                        size_s: int = 5, delay_s: int = 2) -> DataFrame:
    """Five-second per-sensor sums with a 2-second watermark; each window is written once, when it closes.

    Windows still open are read from the state store, where they go on growing.
    """
    work = _work(spark, "stream_tumbling_sum", work)
    timed = _readings(spark, folder, max_files_per_trigger).withColumn("_clock", F.timestamp_seconds("ts"))
    windows = timed.withWatermark("_clock", f"{delay_s} seconds").groupBy(
        "id", F.window("_clock", f"{size_s} seconds")).agg(F.sum("value").alias("total"), F.count("value").alias("readings"))
    bounds = [F.unix_seconds(f"window.{end}").alias(f"window_{end}") for end in ("start", "end")]
    closed = runner.append_rows(windows.select("id", *bounds, "total", "readings"), work)
    state = runner.read_state(spark, work) if ended else None
    if state is None:
        return closed
    still_open = state.select("key.id", "key.window", F.col("value.sum").alias("total"), F.col("value.count").alias("readings"))
    return closed.unionByName(still_open.select("id", *bounds, "total", "readings"))


# -- dedup ----------------------------------------------------------------------------------


def stream_sensor_dedup(spark: SparkSession, folder: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """First arrival of each (sensor, value) on the live stream; seen pairs are kept without expiry.

    A streaming aggregate keeps, per (sensor, value), the row with the
    smallest ``seq`` -- the seen-set lives in the state store and never
    expires.  Every row is stamped with its micro-batch's timestamp
    (``current_timestamp()`` is fixed per micro-batch and recorded in the
    offset log, so a retried batch gets the same stamp); a pair is written
    only by the micro-batch that first saw it, when the kept row carries that
    batch's stamp.
    """
    work = _work(spark, "stream_sensor_dedup", work)
    readings = _readings(spark, folder, max_files_per_trigger)
    stamped = readings.withColumn("_v", F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))).withColumn(
        "_batch_ts", F.current_timestamp()
    )
    firsts = stamped.groupBy("id", "_v").agg(
        F.min_by(F.struct("seq", "id", "ts", "value", "_batch_ts"), F.col("seq")).alias("_r"),
        F.max("_batch_ts").alias("_now"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("_r._batch_ts") == F.col("_now")).select("_r.seq", "_r.id", "_r.ts", "_r.value")
        fresh.write.mode("overwrite").parquet(f"{work}/kept/batch={batch_id}")

    writer = firsts.writeStream.outputMode("update").foreachBatch(write)
    runner.run_available(writer, f"{work}/checkpoint")
    rows = readings.select("seq", "id", "ts", "value")
    return runner.read_rows(spark, f"{work}/kept", rows.schema).select(*rows.columns)


# -- sequences ------------------------------------------------------------------------------

ORDER_WINDOW_S = 3_600
LOGIN_WINDOW_S = 600
HOT_WINDOW_S = 60
LOGIN_DELAY_S = 2_000


def stream_order_watch(spark: SparkSession, folder: str, work: str | None = None,
                       max_files_per_trigger: int | None = None, ended: bool = True,
                       within_s: int = orders.PAY_WITHIN) -> DataFrame:
    """Paid-in-time matches and 15-minute timeouts, kept in two tables (``paid`` and ``timeout``).

    No row is late: whenever one arrives, the order's attempts around it are decided anew.
    """
    log = stream_table(spark, folder, "order_log", max_files_per_trigger)
    windows = rows_by_window(log, ["order_id"], "event_time", ["event_type"], ORDER_WINDOW_S, within_s)

    def decide(create: Column, after: Column) -> Column:
        following = F.get(after, F.lit(0))
        expired = F.coalesce(following["time"] - create["time"] >= within_s, F.lit(True))
        status = F.when(expired, "timeout").when(following["event_type"] == "pay", "paid")
        return F.struct(create["seq"].alias("create_seq"), status.alias("status"),
                        F.when(~expired, following["seq"]).alias("pay_seq"))

    found = find_attempts(windows, ORDER_WINDOW_S, lambda row: row["event_type"] == "create", decide)
    return run_attempts(found, ["order_id"], ["paid", "timeout"], _work(spark, "stream_order_watch", work),
                        None if ended else {"timeout": within_s})


def stream_hot_readings(spark: SparkSession, folder: str, work: str | None = None,
                        max_files_per_trigger: int | None = None, ended: bool = True,
                        within_s: int = sensors.HOT_WITHIN) -> DataFrame:
    """Three readings of one sensor above 30 within 10 s (``match``), and attempts that expired (``timeout``).

    Every hot reading starts an attempt; cooler readings in between are skipped and no row is late.
    """
    hot = stream_table(spark, folder, "sensor_readings", max_files_per_trigger).filter(sensors.hot_condition())
    windows = rows_by_window(hot, ["id"], "ts", [], HOT_WINDOW_S, within_s)

    def decide(first: Column, after: Column) -> Column:
        near = F.filter(F.slice(after, 1, sensors.HOT_COUNT - 1), lambda row: row["time"] - first["time"] < within_s)
        rows = F.concat(F.array(first), near)
        status = F.when(F.size(rows) == sensors.HOT_COUNT, "match").otherwise("timeout")
        return F.struct(first["seq"].alias("start_seq"), status.alias("status"),
                        F.transform(rows, lambda row: row["seq"]).alias("seqs"),
                        F.transform(rows, lambda row: row["time"]).alias("ts_list"))

    found = find_attempts(windows, HOT_WINDOW_S, lambda row: F.lit(True), decide)
    return run_attempts(found, ["id"], ["match", "timeout"], _work(spark, "stream_hot_readings", work),
                        None if ended else {"timeout": within_s})


def stream_login_failure_alerts(spark: SparkSession, folder: str, work: str | None = None,
                                max_files_per_trigger: int | None = None, ended: bool = True,
                                within_s: int = 2, delay_s: int = LOGIN_DELAY_S) -> DataFrame:
    """Adjacent failed-login pairs under 2 s, settled once the watermark (2,000 s behind) passes them."""
    logins = stream_table(spark, folder, "login_log", max_files_per_trigger)
    windows = rows_by_window(logins, ["user_id"], "event_time", ["event_type"], LOGIN_WINDOW_S, within_s, delay_s)

    def decide(first: Column, after: Column) -> Column:
        second = F.get(after, F.lit(0))
        pair = (second["event_type"] == "fail") & (second["time"] - first["time"] < within_s)
        return F.struct(F.when(pair, "alert").alias("status"), first["seq"].alias("first_seq"),
                        second["seq"].alias("second_seq"), first["time"].alias("first_time"),
                        second["time"].alias("second_time"))

    found = find_attempts(windows, LOGIN_WINDOW_S, lambda row: row["event_type"] == "fail", decide)
    return run_attempts(found, ["user_id"], ["alert"], _work(spark, "stream_login_failure_alerts", work),
                        None if ended else {"alert": within_s + delay_s}).drop("status")


# -- payments and receipts ------------------------------------------------------------------


def _transactions(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    """Per transaction id, its payments (side 0) and receipts (side 1) in order; kept without expiry."""
    pays = stream_table(spark, folder, "order_log", max_files).filter(F.col("event_type") == "pay")
    receipts = stream_table(spark, folder, "receipt_log", max_files)
    both = pays.select("tx_id", "event_time", F.lit(0).alias("side"), "seq").unionByName(
        receipts.select("tx_id", "event_time", F.lit(1).alias("side"), "seq"))
    return both.groupBy("tx_id").agg(F.sort_array(F.collect_list(F.struct("event_time", "side", "seq"))).alias("rows"))


def _matched(rows: Column) -> Column:
    """Pairs of a payment and a receipt: one row waits, the next one of the other side matches it."""
    row = "struct<event_time:bigint,side:int,seq:bigint>"
    start = F.struct(F.lit(None).cast(row).alias("waiting"),
                     F.array().cast(f"array<struct<pay:{row},receipt:{row}>>").alias("pairs"))

    def step(so_far: Column, new: Column) -> Column:
        waiting = so_far["waiting"]
        meets = F.coalesce(waiting["side"] != new["side"], F.lit(False))
        pair = F.struct(F.when(new["side"] == 0, new).otherwise(waiting).alias("pay"),
                        F.when(new["side"] == 1, new).otherwise(waiting).alias("receipt"))
        pairs = F.when(meets, F.concat(so_far["pairs"], F.array(pair))).otherwise(so_far["pairs"])
        return F.struct(F.when(~meets, new).alias("waiting"), pairs.alias("pairs"))

    return F.aggregate(rows, start, step, lambda end: end["pairs"])


def stream_reconcile_payments(spark: SparkSession, folder: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments and receipts matched on two live streams; unmatched rows wait in state without expiry.

    A row that arrives late is put in its place and its transaction is matched anew.
    """
    pairs = _transactions(spark, folder, max_files_per_trigger).filter(F.size("rows") > 1).select(
        "tx_id", _matched(F.col("rows")).alias("pairs"))
    table = runner.keep_table(pairs, ["tx_id"], _work(spark, "stream_reconcile_payments", work))
    return table.select("tx_id", F.explode("pairs").alias("_p")).select(
        "tx_id", F.col("_p.pay.seq").alias("pay_seq"), F.col("_p.receipt.seq").alias("receipt_seq"),
        F.col("_p.pay.event_time").alias("pay_time"), F.col("_p.receipt.event_time").alias("receipt_time"))


def stream_reconcile_unmatched(spark: SparkSession, folder: str, work: str | None = None,
                               max_files_per_trigger: int | None = None, ended: bool = True,
                               bound_s: int = 1_800, delay_s: int = 7_200) -> DataFrame:
    """Live payments and receipts whose counterpart does not come within ``bound_s`` of their own time.

    Both streams are joined within the bound; a row is reported, and
    forgotten, once ``bound_s`` and the allowed lateness ``delay_s`` have passed.
    ``ended`` adds rows still waiting, as if no counterpart came any more.
    """
    work = _work(spark, "stream_reconcile_unmatched", work)
    logs = {"payment": stream_table(spark, folder, "order_log", max_files_per_trigger).where("event_type = 'pay'"),
            "receipt": stream_table(spark, folder, "receipt_log", max_files_per_trigger)}
    columns = ["seq", "tx_id", "event_time"]
    sides = [
        log.select(*[F.col(c).alias(f"{side}_{c}") for c in columns], F.timestamp_seconds("event_time").alias(f"{side}_clock"))
        .withWatermark(f"{side}_clock", f"{delay_s} seconds") for side, log in logs.items()]
    near = F.expr(f"payment_tx_id = receipt_tx_id AND payment_clock >= receipt_clock - INTERVAL {bound_s} SECONDS"
                  f" AND payment_clock <= receipt_clock + INTERVAL {bound_s} SECONDS")
    joined = runner.append_rows(sides[0].join(sides[1], near, "full_outer"), work)
    found = None
    for side, other, at in (("payment", "receipt", "left"), ("receipt", "payment", "right")):
        own = [F.lit(side).alias("side"), *[F.col(f"{side}_{c}").alias(c) for c in columns]]
        rows = joined.where(F.col(f"{other}_seq").isNull()).select(*own)
        state = runner.read_state(spark, work, join_side=at) if ended else None
        if state is not None:
            waiting = state.select("value.*").join(joined.select(f"{side}_seq"), f"{side}_seq", "left_anti")
            rows = rows.unionByName(waiting.select(*own))
        found = rows if found is None else found.unionByName(rows)
    return found


# -- ingest ------------------------------------------------------------------------------------------


def _sort_out(parsed: DataFrame, work: str) -> DataFrame:
    """Land valid rows in ``readings`` and the others in ``quarantine``; returns both.

    Each micro-batch is written under its batch id in both tables, replacing
    what a retried attempt of the same batch wrote, so any number of stops
    and restarts leaves exactly one copy of each row.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter("valid").write.mode("overwrite").parquet(f"{work}/readings/batch={batch_id}")
        batch.filter("NOT valid").write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
        batch.unpersist()

    runner.run_available(parsed.writeStream.foreachBatch(write), f"{work}/checkpoint")
    readings, quarantine = [
        runner.read_rows(parsed.sparkSession, f"{work}/{name}", parsed.schema).select(*parsed.columns)
        for name in ("readings", "quarantine")
    ]
    return readings.unionByName(quarantine)


def ingest_sensor_lines(spark: SparkSession, folder: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed device lines into a readings table, with unparsable lines in a quarantine table."""
    lines = stream_table(spark, folder, "sensor_lines", max_files_per_trigger)
    return _sort_out(ingest.parsed_lines(lines), _work(spark, "ingest_sensor_lines", work))


def stream_topic_readings(spark: SparkSession, folder: str, work: str | None = None,
                          max_files_per_trigger: int | None = None, records: DataFrame | None = None) -> DataFrame:
    """Typed readings from the topic, each record once, with unparsable records in a quarantine table.

    ``records`` takes a broker subscription, as in :func:`kafka_topic_ingest`.
    """
    landed = _records(spark, folder, max_files_per_trigger, records).withColumnRenamed("value", "line")
    parsed = ingest.parsed_lines(landed.select("topic", "partition", "offset", "broker_time", "line"))
    routes = {"readings": "valid", "quarantine": "true"}
    return runner.land_records(parsed, LOG, "offset", _work(spark, "stream_topic_readings", work), routes)


#: What names one ordered log of the broker.
LOG = ["topic", "partition"]


def _records(spark: SparkSession, folder: str, max_files: int | None, records: DataFrame | None) -> DataFrame:
    """Decoded topic records from ``records`` or the stored topic."""
    return decode_records(stream_table(spark, folder, "topic_records", max_files) if records is None else records)


def kafka_topic_ingest(spark: SparkSession, folder: str, work: str | None = None,
                       max_files_per_trigger: int | None = None, records: DataFrame | None = None) -> DataFrame:
    """Land each topic record once: redelivered copies share (topic, partition, offset) and are dropped.

    ``records`` is the stream to land, such as a broker subscription from
    :func:`tidemark.sources.kafka.source_kafka`; by default the stored copy of
    the topic is read as a stream of files.
    """
    landed = _records(spark, folder, max_files_per_trigger, records)
    return runner.land_records(landed, LOG, "offset", _work(spark, "kafka_topic_ingest", work), {"records": "true"})


# -- routing ------------------------------------------------------------------------------------


def stream_split_by_threshold(spark: SparkSession, folder: str, work: str | None = None,
                              threshold: float = 50.0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Route live readings above ``threshold`` to a ``main`` table and the rest to ``low_temp``.

    One read of the stream feeds both sinks: each micro-batch is written to
    both tables under its batch id, so a retried batch replaces its own
    output.
    """
    work = _work(spark, "stream_split_by_threshold", work)
    readings = stream_table(spark, folder, "sensor_readings", max_files_per_trigger)
    tagged = split_by_threshold(readings.filter(F.col("value").isNotNull()).select("seq", "id", "ts", "value"),
                                "value", threshold)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for route in ("main", "low_temp"):
            batch.filter(F.col("output") == route).drop("output").write.mode("overwrite").parquet(
                f"{work}/{route}/batch={batch_id}"
            )
        batch.unpersist()

    runner.run_available(tagged.writeStream.foreachBatch(write), f"{work}/checkpoint")
    main, low_temp = [
        runner.read_rows(spark, f"{work}/{route}", tagged.drop("output").schema).select(
            "seq", "id", "ts", "value", F.lit(route).alias("output"))
        for route in ("main", "low_temp")
    ]
    return main.unionByName(low_temp)


# -- per-sensor processors in arrival order ---------------------------------------------------------------


def _live_readings(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return _readings(spark, folder, max_files).select("id", "seq", "ts", "value", F.unix_micros("arrived_at").alias("arrived_us"), "arrived_at")


def _alerts(spark: SparkSession, name: str, folder: str, work: str | None, kinds: Sequence[str],
            max_files: int | None, ended: bool = True) -> DataFrame:
    """Alerts of ``kinds``; ``ended`` adds the deadlines that would be met if no further row came."""
    work = _work(spark, name, work)
    processor = processors.SensorAlerts(kinds)
    found = run_processor(_live_readings(spark, folder, max_files).drop("arrived_at"), ["id"], processor, processor.output, work)
    for kind in kinds if ended else ():
        state = runner.read_state(spark, work, kind) if kind in processors.RISES else None
        if state is not None:
            due = F.col("value.deadline") - processors.RISES[kind][2]
            pending = state.where("value.deadline is not null").select(
                F.lit(kind).alias("kind"), "key.id", F.col("value.started").alias("seq"), due.alias("alert_us"))
            found = found.unionByName(pending, allowMissingColumns=True)
    return found


def stream_rising_alert(spark: SparkSession, folder: str, work: str | None = None,
                        max_files_per_trigger: int | None = None, ended: bool = True) -> DataFrame:
    """The 5-second rising alert on the live readings, per sensor in arrival order."""
    alerts = _alerts(spark, "stream_rising_alert", folder, work, ["rising"], max_files_per_trigger, ended)
    return alerts.select("id", F.unix_seconds(F.timestamp_micros("alert_us")).alias("alert_ts"), F.col("seq").alias("start_seq"))


def stream_deadband_alert(spark: SparkSession, folder: str, work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Dead-band alerts on the live readings; the baseline is kept in state between micro-batches."""
    alerts = _alerts(spark, "stream_deadband_alert", folder, work, ["deadband"], max_files_per_trigger)
    return alerts.select("seq", "id", F.unix_seconds(F.timestamp_micros("alert_us")).alias("ts"), "value", "baseline")


def stream_sensor_alerts(spark: SparkSession, folder: str, work: str | None = None,
                         max_files_per_trigger: int | None = None, ended: bool = True) -> DataFrame:
    """Jump, dead-band and rising alerts of every kind, raised from one stream into one table."""
    kinds = ["jump", "deadband", *processors.RISES]
    alerts = _alerts(spark, "stream_sensor_alerts", folder, work, kinds, max_files_per_trigger, ended)
    return alerts.select("kind", "id", "seq", F.timestamp_micros("alert_us").alias("alert_at"))


def _running_figures(spark: SparkSession, name: str, folder: str, work: str | None, max_files: int | None) -> DataFrame:
    processor = processors.RunningFigures()
    return run_processor(_readings(spark, folder, max_files).select("id", "seq", "value"), ["id"], processor, processor.output, _work(spark, name, work))


def stream_running_top3(spark: SparkSession, folder: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each live reading with its sensor's three highest values so far."""
    figures = _running_figures(spark, "stream_running_top3", folder, work, max_files_per_trigger)
    return figures.select("seq", "id", F.col("top").alias("top3"))


def stream_sensor_running_totals(spark: SparkSession, folder: str, work: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each live reading with its sensor's running sum and running average."""
    figures = _running_figures(spark, "stream_sensor_running_totals", folder, work, max_files_per_trigger)
    return figures.drop("top")


def stream_tumbling_idle_flush(spark: SparkSession, folder: str, work: str | None = None,
                               max_files_per_trigger: int | None = None, ended: bool = True,
                               size: int = 5, delay: int = 3, idle_s: int = 50) -> DataFrame:
    """Five-second sums per sensor; a sensor silent for 50 s of arrival time has its open windows closed.

    The clock is the latest arrival from any sensor, so a sensor need not send
    again.  With ``ended`` every sensor counts as silent from its last reading on.
    """
    work = _work(spark, "stream_tumbling_idle_flush", work)
    processor = processors.IdleWindows(size, delay, idle_s)
    readings = _live_readings(spark, folder, max_files_per_trigger)
    closed = run_processor(readings, ["id"], processor, processor.output, work, clock="arrived_at")
    state = runner.read_state(spark, work, "open") if ended else None
    if state is None:
        return closed
    start = F.col("user_map_key.window_start")
    return closed.unionByName(state.select(
        "key.id", start.alias("window_start"), (start + size).alias("window_end"), "user_map_value.total",
        "user_map_value.readings", F.lit(True).alias("idle")))


def matched_payments(spark: SparkSession, folder: str, work: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments matched to receipts as they arrive, by a processor that both streams share."""
    pays = stream_table(spark, folder, "order_log", max_files_per_trigger).where("event_type = 'pay'")
    receipts = stream_table(spark, folder, "receipt_log", max_files_per_trigger)
    processor = processors.PaymentMatcher()
    both = pays.withColumns({"side": F.lit(0), "detail": F.col("order_id").cast("string")}).select(processor.columns).unionByName(
        receipts.withColumns({"side": F.lit(1), "detail": F.col("pay_channel")}).select(processor.columns))
    shared = both.where("tx_id is not null").withColumn("share", F.pmod(F.xxhash64("tx_id"), F.lit(processor.shares)))
    pairs = run_processor(shared, ["share"], processor, processor.output, _work(spark, "matched_payments", work))
    return pairs.withColumn("order_id", F.col("order_id").cast("long"))


# -- SQL statements of the final results ------------------------------------------------------------------
# Replayed to the end, these jobs return what the batch jobs return.

STREAM_WORD_COUNT_SQL = traffic.WORD_COUNT_SQL
STREAM_AD_CLICKS_SQL = traffic.AD_CLICKS_BY_PROVINCE_SQL
STREAM_SENSOR_DEDUP_SQL = sensors.SENSOR_DEDUP_FIRST_SQL
STREAM_RECONCILE_PAYMENTS_SQL = (
    f"SELECT tx_id, pay_seq, receipt_seq, pay_time, receipt_time FROM ({orders.RECONCILE_PAYMENTS_SQL})"
)
STREAM_ORDER_WATCH_SQL = f"""
SELECT order_id, create_seq, 'paid' AS status, pay_seq FROM ({orders.ORDERS_PAID_IN_TIME_SQL})
UNION ALL
SELECT order_id, create_seq, 'timeout' AS status, NULL::BIGINT AS pay_seq FROM ({orders.ORDER_TIMEOUTS_SQL})
"""
INGEST_SENSOR_LINES_SQL = ingest.PARSED_LINES_SQL
KAFKA_TOPIC_INGEST_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(key) AS key,
       decode(value) AS value, "timestamp" AS broker_time
FROM topic_records
"""
ORDER_CURRENT_STATE_SQL = """
SELECT order_id, event_type, tx_id, event_time, seq AS last_seq, events FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, seq DESC) AS r,
         count(*) OVER (PARTITION BY order_id) AS events
  FROM order_log
) WHERE r = 1
"""
SENSOR_LATEST_STATE_SQL = f"""
SELECT id, ts, value, seq, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS r,
         count(*) OVER (PARTITION BY id) AS readings
  FROM ({sensors.VALID})
) WHERE r = 1
"""
