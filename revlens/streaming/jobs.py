"""Structured Streaming versions of the monitoring and scoring jobs.

Every stream reads its table's files from a folder with a declared schema,
keeps event-time state for three hours behind the greatest time seen
(watermark), and writes each micro-batch with ``foreachBatch`` into its own
``batch_id=N`` partition, overwriting it. A batch replayed after a failure
therefore replaces its own output, and a restart from the checkpoint adds
nothing twice. Aggregating streams write updated rows only; readers take the
latest update of every key.

Streams keep counts at the 15-second slot (or one-minute window) level; the
sliding five-minute windows and bucket quantiles are computed from the slot
rows when the result is read, so each event updates one state row instead of
twenty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import feedback as fb
from revlens.operators import monitoring as mon
from revlens.operators import reviews as rv
from revlens.operators import scoring as sc
from revlens.session import work_path

WATERMARK = "3 hours"
#: Reviews are scored in batches of about so many bytes of files. Each batch has a fixed cost, however small it is.
SCORED_BYTES = 512 << 20
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, table: str, schema: str, batch_bytes: int | None = None) -> DataFrame:
    """``{table}.parquet*`` of ``folder`` as a stream: single files or folders of part files.

    All files present at the start form one batch. Files come in the order of their modification
    times, which need not follow the event times inside; a watermark that moved between them
    would drop rows. ``batch_bytes`` makes smaller batches for streams without a watermark.
    """
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{folder}/{table}.parquet*")


def _write_batches(df: DataFrame, sink: str, checkpoint: str, mode: str = "update", process=None,
                   state_on_disk: bool = False) -> None:
    """Run the stream over all that is there and write each batch to ``sink``, or to the tables
    that ``process(batch)`` names. ``state_on_disk`` keeps state in RocksDB and not in executor memory."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if process:
            batch = batch.persist()
        for path, frame in (process(batch) if process else {sink: batch}).items():
            frame.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if process:
            batch.unpersist()

    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE)
    if state_on_disk:
        conf.set(STATE_STORE, ROCKSDB)
    try:  # a query keeps the settings that it starts with
        query = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                   .foreachBatch(write).trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


def latest_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The last written version of every key."""
    rows = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def _paths(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    out = out or work_path(spark, name)
    return f"{out}/table", f"{out}/checkpoint"


# ---------------------------------------------------------------- request metrics

def run_request_metrics(spark: SparkSession, folder: str, out: str) -> None:
    sink, ckpt = f"{out}/table", f"{out}/checkpoint"
    src = read_stream(spark, folder, "api_requests", schemas.API_REQUESTS)
    dedup = src.withWatermark("ts", WATERMARK).dropDuplicates(["request_id", "ts"])
    agg = dedup.groupBy(F.window("ts", "1 minute").alias("w"), "endpoint", "status_code").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("error_type").isNotNull()).alias("errors"))
    _write_batches(agg.select(F.col("w.start").alias("window_start"), "endpoint", "status_code",
                              "requests", "errors"), sink, ckpt)


def request_metrics(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, f"{out}/table", ["window_start", "endpoint", "status_code"])


def stream_request_metrics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Requests and errors per one-minute window, endpoint and status, kept by a stream."""
    out = out or work_path(spark, "stream-requests")
    run_request_metrics(spark, data_dir, out)
    return request_metrics(spark, out)


# ---------------------------------------------------------------- label trend

def run_label_trend(spark: SparkSession, folder: str, out: str) -> None:
    src = read_stream(spark, folder, "api_predictions", schemas.API_PREDICTIONS)
    slots = src.withWatermark("ts", WATERMARK).groupBy(F.window("ts", "15 seconds").alias("w"), "label") \
               .agg(F.count(F.lit(1)).alias("_n"))
    _write_batches(slots.select(F.unix_micros(F.col("w.start")).alias("_slot"), "label", "_n"),
                   f"{out}/table", f"{out}/checkpoint")


def label_trend(spark: SparkSession, out: str, window_seconds: int = 300) -> DataFrame:
    slots = latest_rows(spark, f"{out}/table", ["_slot", "label"])
    windows = mon.spread_to_windows(slots, window_seconds)
    agg = windows.groupBy("_wstart", "label").agg(F.sum("_n").cast("long").alias("predictions"))
    return agg.select(F.timestamp_micros("_wstart").alias("window_start"), "label", "predictions",
                      (F.col("predictions") / F.lit(float(window_seconds))).alias("rate"))


def stream_label_trend(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-label prediction rates over sliding five-minute windows, kept by a stream."""
    out = out or work_path(spark, "stream-labels")
    run_label_trend(spark, data_dir, out)
    return label_trend(spark, out)


# ---------------------------------------------------------------- feedback

def run_feedback_counts(spark: SparkSession, folder: str, out: str) -> None:
    src = read_stream(spark, folder, "review_feedback", schemas.REVIEW_FEEDBACK)
    subs = src.withWatermark("timestamp", WATERMARK).dropDuplicates(fb.FEEDBACK_COLUMNS)
    # The store receives each distinct submission once.
    _write_batches(subs, f"{out}/store", f"{out}/store-checkpoint", mode="append")
    src2 = read_stream(spark, folder, "review_feedback", schemas.REVIEW_FEEDBACK)
    counts = src2.withWatermark("timestamp", WATERMARK).dropDuplicates(fb.FEEDBACK_COLUMNS) \
                 .groupBy(F.window("timestamp", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("feedback"))
    _write_batches(counts.select(F.col("w.start").alias("window_start"), "feedback"),
                   f"{out}/table", f"{out}/checkpoint")


def feedback_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, f"{out}/table", ["window_start"])


def stream_feedback_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct feedback submissions per minute, kept by a stream that also fills the store."""
    out = out or work_path(spark, "stream-feedback")
    run_feedback_counts(spark, data_dir, out)
    return feedback_counts(spark, out)


# ---------------------------------------------------------------- latency quantiles

def run_latency_slots(spark: SparkSession, folder: str, out: str) -> None:
    src = read_stream(spark, folder, "api_requests", schemas.API_REQUESTS)
    obs = src.withWatermark("ts", WATERMARK).dropDuplicates(["request_id", "ts"]) \
             .filter(F.col("duration").isNotNull())
    slots = obs.groupBy(F.window("ts", "15 seconds").alias("w"), F.col("endpoint").alias("series")) \
               .agg(*mon.bucket_counts(F.col("duration"), mon.LATENCY_BOUNDS))
    _write_batches(slots.select(F.unix_micros(F.col("w.start")).alias("_slot"), "series",
                                mon.counts_array(mon.LATENCY_BOUNDS).alias("_counts")),
                   f"{out}/table", f"{out}/checkpoint")


def latency_quantiles(spark: SparkSession, out: str) -> DataFrame:
    slots = latest_rows(spark, f"{out}/table", ["_slot", "series"])
    q = mon.quantiles_from_slots(slots, mon.LATENCY_BOUNDS, mon.LATENCY_QUANTILES, mon.LATENCY_BOUNDS[-1],
                                 with_all=True)
    return q.withColumnRenamed("series", "endpoint")


def stream_latency_quantiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bucketed latency quantiles per endpoint over sliding five-minute windows, kept by a stream."""
    out = out or work_path(spark, "stream-latency")
    run_latency_slots(spark, data_dir, out)
    return latency_quantiles(spark, out)


# ---------------------------------------------------------------- in flight

def run_requests_in_flight(spark: SparkSession, folder: str, out: str) -> None:
    """Write how each batch of the log changes the number of requests in flight.

    Changes add up over batches, so a request that runs on for days needs no state; only request ids
    are remembered, for as long as the watermark lets copies in.
    """
    src = read_stream(spark, folder, "api_requests", schemas.API_REQUESTS).select("request_id", "ts", "duration")
    requests = src.withWatermark("ts", WATERMARK).dropDuplicates(["request_id", "ts"])
    _write_batches(requests, f"{out}/changes", f"{out}/checkpoint", mode="append", process=lambda batch: {
        f"{out}/changes": mon.flight_changes(batch), f"{out}/span": mon.flight_span(batch)})


def requests_in_flight(spark: SparkSession, out: str) -> DataFrame:
    changes = spark.read.parquet(f"{out}/changes").groupBy("tick").agg(F.sum("delta").alias("delta"))
    return mon.in_flight_at_ticks(changes, spark.read.parquet(f"{out}/span"))


def stream_requests_in_flight(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Requests in flight at every 15-second tick, kept by a stream."""
    out = out or work_path(spark, "stream-in-flight")
    run_requests_in_flight(spark, data_dir, out)
    return requests_in_flight(spark, out)


# ---------------------------------------------------------------- scoring

SCORED = ["review_id", "status", "label", "confidence", *sc.PROBS, "is_reliable"]


def run_score_reviews(spark: SparkSession, folder: str, model: sc.TermModel, out: str) -> None:
    """Validate and score reviews as they arrive; rejects go to a quarantine table.

    A review delivered again is dropped by the stream's de-duplication state
    (copies share the id, and late copies must not be lost, so this state is
    kept per id rather than bounded by time, and on disk as it only grows).
    """
    src = read_stream(spark, folder, "reviews_raw", schemas.REVIEWS_RAW, batch_bytes=SCORED_BYTES).dropDuplicates(["review_id"])
    checked_reviews = rv.validate_inputs(src.select("review_id", "text", "verified_purchase"))

    def process(checked: DataFrame) -> dict:
        valid = checked.filter(F.col("status") == "valid")
        pred = sc.rounded_prediction(sc.predict(valid, model)).withColumn("status", F.lit("scored"))
        rejected = checked.filter(F.col("status") != "valid").select("review_id", "status", "text")
        return {f"{out}/predictions": pred.select(*SCORED), f"{out}/quarantine": rejected}

    _write_batches(checked_reviews, f"{out}/predictions", f"{out}/checkpoint", mode="append", process=process,
                   state_on_disk=True)


def scored_reviews(spark: SparkSession, out: str) -> DataFrame:
    pred = spark.read.parquet(f"{out}/predictions").drop("batch_id")
    rejected = spark.read.parquet(f"{out}/quarantine").select(
        "review_id", "status", *[F.lit(None).cast(t).alias(c) for c, t in
                                 [("label", "string"), ("confidence", "double"), ("p_negatif", "double"),
                                  ("p_neutre", "double"), ("p_positif", "double"), ("p_spam", "double"),
                                  ("is_reliable", "boolean")]])
    return pred.select(*SCORED).unionByName(rejected)


def stream_score_reviews(spark: SparkSession, data_dir: str, run_id: str | None = None,
                         out: str | None = None) -> DataFrame:
    """One scored or rejected row per review, produced by a restartable stream."""
    from revlens.sources.tables import read_table

    out = out or work_path(spark, "stream-scores")
    model = sc.load_term_model(read_table(spark, data_dir, "model_terms"), run_id)
    run_score_reviews(spark, data_dir, model, out)
    return scored_reviews(spark, out)
