"""The batch job: archive, validate, quarantine, deduplicate, build and write
the star schema, then record the high-water date and the run metrics.

One run is a handful of Spark jobs over a single scan of the input:

1. the landed records are archived under the run id, each with its parsed
   fields and reject reason, and read back from the archive, so everything
   after sees exactly what was archived and the JSON is parsed only once;
2. rejects are written to the quarantine, and valid records flow, through
   one shuffle on ``order_id``, into a staged table of latest versions;
3. dimensions, then the fact, are built from that staged table and written;
4. the state row is appended only after every write succeeded, then metrics.

Counts for the metrics are gathered with ``DataFrame.observe`` while the data
is written, not by extra scans.  Writes are ordered (dimensions, fact,
state) and each one is idempotent, so rerunning a stopped run repairs it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.operators.orders import (
    REJECT_REASONS,
    latest_orders,
    parse_order_docs,
    rejected_orders,
)
from ordertide.operators.star import (
    conform,
    dim_product as build_dim_product,
    dim_user as build_dim_user,
    fact_order_uncast,
)
from ordertide.plans.sinks import (
    append_rows,
    drop_run_staging,
    clear_fact_dates,
    stage,
    write_fact_partitions,
    write_order_versions,
    write_quarantine,
    write_raw_archive,
    write_table,
)
from ordertide.plans.warehouse import Warehouse, new_run_id
from ordertide.schemas import (
    DIM_PRODUCT,
    DIM_USER,
    FACT_ORDER,
    ORDER_DOCS,
    RUN_METRICS,
    RUN_STATE,
    column_names,
)
from ordertide.session import ensure_utc
from ordertide.sources.curated import read_fact
from ordertide.sources.files import read_orders_json_array, spread

# Steps of a run, in the order they write.
STEPS = ("archive", "quarantine", "dimensions", "fact", "state", "metrics")


class StopRun(Exception):
    """Raised to stop a run after a given step (used to exercise restarts)."""


@dataclass
class RunResult:
    run_id: str
    metrics: dict[str, int] = field(default_factory=dict)
    high_water: dt.date | None = None
    steps_done: list[str] = field(default_factory=list)


def parse_cutoff(since: str | dt.date | None) -> dt.date | None:
    """Validate a cutoff: a calendar date ``yyyy-MM-dd``, or None.

    A time of day would overwrite that day with part of its rows, so it is
    refused, as is any malformed text.
    """
    if since is None:
        return None
    if isinstance(since, dt.datetime):
        raise ValueError(f"cutoff must be a date without a time of day: {since!r}")
    if isinstance(since, dt.date):
        return since
    text = str(since)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"cutoff must be a date yyyy-MM-dd: {since!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"cutoff is not a valid date: {since!r}") from exc


def midnight_utc(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` if it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path).select(*column_names(schema))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path.

    Only then is a table empty; after any other failure, going on would
    overwrite stored history with what is left.
    """
    return error.getCondition() == "PATH_NOT_FOUND"


def observed(obs: Observation, counts: list[str], **others) -> dict:
    """Metrics of a finished observation; an input with no partitions runs no
    task and reports nothing, which means zero counts."""
    try:
        got = dict(obs.get)
    except Exception:
        got = {}
    return {**{c: 0 for c in counts}, **others, **{k: v for k, v in got.items() if v is not None or k not in counts}}


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (an empty one with only a commit marker counts)."""
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return False


def read_high_water(spark: SparkSession, target: str) -> dt.date | None:
    """The latest stored high-water date, or None without usable state."""
    wh = Warehouse(target)
    rows = (
        read_or_empty(spark, wh.run_state, RUN_STATE)
        .where(F.col("last_processed_date").isNotNull())
        .orderBy(F.col("last_run").desc(), F.col("run_id").desc())
        .limit(1)
        .collect()
    )
    return rows[0]["last_processed_date"] if rows else None


def merge_dim_user(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows for users in the batch, with the earlier first order time;
    stored rows for users only in storage."""
    stored_first = stored.groupBy("user_id").agg(F.min("first_order_date").alias("_stored_first"))
    updated = batch.join(stored_first, "user_id", "left").withColumn(
        "first_order_date", F.least("first_order_date", "_stored_first")
    )
    kept = stored.join(batch.select("user_id").distinct(), "user_id", "left_anti")
    cols = column_names(DIM_USER)
    return updated.select(*cols).unionByName(kept.select(*cols))


def merge_dim_product(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows for skus in the batch; stored rows for skus only in storage."""
    kept = stored.join(batch.select("sku").distinct(), "sku", "left_anti")
    cols = column_names(DIM_PRODUCT)
    return batch.select(*cols).unionByName(kept.select(*cols))


def prepare_latest(
    parsed: DataFrame, cutoff: dt.date | None, path: str
) -> tuple[DataFrame, Observation]:
    """Stage the latest version of each valid order created at or after ``cutoff``.

    Valid records before the cutoff are counted as ``records_cut``, not as rejects.
    """
    obs = Observation("valid")
    valid = parsed.where(F.col("reject_reason").isNull())
    before = (
        F.col("created_at") < F.lit(midnight_utc(cutoff)) if cutoff is not None else F.lit(False)
    )
    valid = valid.observe(
        obs,
        F.count_if(~before).alias("records_valid"),
        F.count_if(before).alias("records_cut"),
    ).where(~before)
    latest = latest_orders(
        valid.select(
            "doc_id", "source_file", "line_no", "received_at", "order_id", "user_id",
            "amount", "currency", "created_at", "items", "promo_code",
        )
    )
    return stage(latest, path), obs


def write_dimension(
    spark: SparkSession, batch: DataFrame, path: str, staging: str, merge: bool, schema: StructType
) -> Observation:
    """Write a dimension: replace it, or merge ``batch`` into the stored one by
    key (staged first, since the stored path is read and overwritten)."""
    obs = Observation(f"dim-{schema.fields[0].name}")
    if merge:
        merger = merge_dim_user if schema is DIM_USER else merge_dim_product
        merged = stage(merger(read_dimension(spark, path, schema), batch), staging, schema)
    else:
        merged = batch
    replace_dimension(merged.observe(obs, F.count(F.lit(1)).alias("rows")), path, schema)
    return obs


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write to a table finished."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _next(path: str) -> str:
    """Where a dimension's new rows are complete before they replace the old ones."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/_next_{name}"


def read_dimension(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored dimension, or its complete copy if the last write was cut short."""
    if not is_complete(spark, path) and is_complete(spark, _next(path)):
        path = _next(path)
    return read_or_empty(spark, path, schema)


def replace_dimension(rows: DataFrame, path: str, schema: StructType) -> None:
    """Replace a dimension; at every moment one complete copy is stored.

    ``rows`` may not read either copy, so merged rows are staged before.  If the
    last write was cut short, the table is first restored from its copy: only
    then can the copy be written anew, however often writes have failed.
    """
    spark = rows.sparkSession
    if not is_complete(spark, path) and is_complete(spark, _next(path)):
        write_table(spark.read.schema(schema).parquet(_next(path)), path)
    write_table(rows, _next(path))
    write_table(spark.read.schema(schema).parquet(_next(path)), path)


def run_batch(
    spark: SparkSession,
    docs: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    *,
    since: str | dt.date | None = None,
    merge_dimensions: bool | None = None,
    stop_after: str | None = None,
) -> RunResult:
    """Run the batch job over ``docs`` into the warehouse at ``target``.

    ``since`` (a date) keeps valid orders created at or after its UTC
    midnight; the dates present in the batch are replaced in the fact, and
    dimensions are merged by key (``merge_dimensions=False`` replaces them).
    With no order left, the curated tables and the high-water mark are left
    as they were.  ``stop_after`` names a step after which the run stops.
    """
    cutoff = parse_cutoff(since)
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}")
    ensure_utc(spark)
    merge = (cutoff is not None) if merge_dimensions is None else merge_dimensions
    wh = Warehouse(target)
    result = RunResult(run_id=new_run_id())

    def done(step: str) -> None:
        result.steps_done.append(step)
        if stop_after == step:
            raise StopRun(step)

    # 1. Archive every landed record before any filter, together with its
    # parse, and work from the archived copy: the JSON is parsed once, and
    # later steps read only the typed columns they need.
    obs_read = Observation("read")
    landed = spread(docs.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_DOCS.fields]))
    write_raw_archive(
        parse_order_docs(landed).observe(obs_read, F.count(F.lit(1)).alias("records_read")),
        wh.raw,
        result.run_id,
    )
    parsed = spark.read.parquet(f"{wh.raw}/run_id={result.run_id}")
    done("archive")

    # 2. Quarantine.
    obs_rej = Observation("rejects")
    rejects = rejected_orders(parsed).observe(
        obs_rej,
        *[F.count_if(F.col("reject_reason") == r).alias(f"rejected_{r}") for r in REJECT_REASONS],
    )
    write_quarantine(rejects, wh.quarantine)
    done("quarantine")

    # 3. Latest versions, staged once for the three tables.
    latest, obs_valid = prepare_latest(parsed, cutoff, wh.staging(result.run_id, "latest"))
    n_latest = latest.count()
    metrics: dict[str, int] = {}
    metrics.update(observed(obs_read, ["records_read"]))
    metrics.update(observed(obs_rej, [f"rejected_{r}" for r in REJECT_REASONS]))
    metrics.update(observed(obs_valid, ["records_valid", "records_cut"]))
    metrics["duplicates_removed"] = metrics["records_valid"] - n_latest
    metrics["orders_kept"] = n_latest
    if cutoff is None:
        # Without a cutoff no valid record is cut; the metric only exists for
        # runs that have one (then read = valid + cut + rejected).
        metrics.pop("records_cut")

    fact_lines = fact_order_uncast(latest, with_flags=True)
    fact = conform(fact_lines, FACT_ORDER)
    if n_latest > 0:
        dim_u = build_dim_user(latest, user_lookup)
        dim_p = build_dim_product(fact, product_lookup)
        obs_u = write_dimension(
            spark, dim_u, wh.dim_user, wh.staging(result.run_id, "dim_user"), merge, DIM_USER
        )
        # Orders without a line leave the stored products as they are.
        obs_p = write_dimension(
            spark, dim_p, wh.dim_product, wh.staging(result.run_id, "dim_product"), merge or fact.isEmpty(), DIM_PRODUCT
        )
        metrics["rows_dim_user"] = observed(obs_u, ["rows"])["rows"]
        metrics["rows_dim_product"] = observed(obs_p, ["rows"])["rows"]
        done("dimensions")

        obs_fact = Observation("fact")
        typed = conform(fact_lines, FACT_ORDER, keep=("price_defaulted",))
        write_fact_partitions(
            typed,
            wh.fact_order,
            (
                obs_fact,
                [
                    F.count(F.lit(1)).alias("rows"),
                    F.count_if("price_defaulted").alias("prices_defaulted"),
                    F.max("created_at").alias("max_created_at"),
                ],
            ),
        )
        # File-by-file loads look up here which version of an order is stored.
        write_order_versions(latest.withColumn("order_date", F.to_date("created_at")), wh.order_versions)
        got = observed(obs_fact, ["rows", "prices_defaulted"], max_created_at=None)
        metrics["rows_fact_order"] = got["rows"]
        metrics["prices_defaulted"] = got["prices_defaulted"]
        if got["rows"] and got["max_created_at"] is not None:
            result.high_water = _utc_date(got["max_created_at"])
        done("fact")
    else:
        # Nothing to load: stored tables stay as they are, and a new target
        # still gets every curated table, empty but with its full schema.
        for path, schema in ((wh.dim_user, DIM_USER), (wh.dim_product, DIM_PRODUCT)):
            if not table_exists(spark, path):
                write_table(spark.createDataFrame([], schema), path)
        if not table_exists(spark, wh.fact_order):
            write_fact_partitions(spark.createDataFrame([], FACT_ORDER), wh.fact_order)
        metrics.update(rows_dim_user=0, rows_dim_product=0, rows_fact_order=0, prices_defaulted=0)

    # 4. State, only after every write succeeded, and only with fact rows.
    record_high_water(spark, wh, result.high_water, result.run_id)
    done("state")

    result.metrics = {k: int(v) for k, v in metrics.items()}
    append_rows(
        spark.createDataFrame(
            [(result.run_id, k, v) for k, v in sorted(result.metrics.items())], RUN_METRICS
        ),
        wh.run_metrics,
    )
    done("metrics")
    drop_run_staging(spark, wh.run_staging(result.run_id))
    return result


def record_high_water(spark: SparkSession, wh: Warehouse, day: dt.date | None, run_id: str) -> None:
    """Store the last order date of a finished run; a run without orders has none."""
    if day is not None:
        finished = dt.datetime.now(dt.timezone.utc)
        append_rows(spark.createDataFrame([(day, finished, run_id)], RUN_STATE), wh.run_state)


def _utc_date(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def full_load(
    spark: SparkSession,
    docs: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    **kwargs,
) -> RunResult:
    """Load everything: no cutoff, dimensions replaced."""
    return run_batch(spark, docs, user_lookup, product_lookup, target, **kwargs)


def full_load_arrays(
    spark: SparkSession,
    paths: str | Sequence[str],
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    **kwargs,
) -> RunResult:
    """Full load from landing files that each hold one JSON array of orders.

    All files are read to their ends first: a missing one, or one that isn't a
    single complete array, fails the run before anything is written.  All
    elements count as received at the start of the run, so that among equal
    versions of an order the later file wins, and in a file the later element.
    """
    started = dt.datetime.now(dt.timezone.utc)
    # Spark's text reader passes over files without a byte.
    texts = spark.read.text(paths if isinstance(paths, str) else list(paths), wholetext=True)
    if texts.count() < len(texts.inputFiles()):
        raise ValueError("not a JSON array of orders: a file is empty")
    docs = read_orders_json_array(spark, paths).withColumn("received_at", F.lit(started))
    docs.write.format("noop").mode("overwrite").save()
    return full_load(spark, docs, user_lookup, product_lookup, target, **kwargs)


def incremental_load(
    spark: SparkSession,
    docs: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    since: str | dt.date,
    **kwargs,
) -> RunResult:
    """Load orders created from ``since`` on top of stored tables."""
    if since is None:
        raise ValueError("an incremental load needs a cutoff date")
    return run_batch(spark, docs, user_lookup, product_lookup, target, since=since, **kwargs)


def resume_from_state(
    spark: SparkSession,
    docs: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    since: str | dt.date | None = None,
    **kwargs,
) -> RunResult:
    """Resume from the stored high-water date, reprocessing that whole day.

    Without a mark, or with one that can't be read, this is a full load.  An explicit cutoff together
    with resuming is ambiguous and refused.
    """
    if since is not None:
        raise ValueError("give either an explicit cutoff or resume from state, not both")
    try:
        mark = read_high_water(spark, target)
    except (PySparkException, Py4JJavaError):  # a damaged mark; tables with data still fail if they are damaged
        mark = None
    return run_batch(spark, docs, user_lookup, product_lookup, target, since=mark, **kwargs)


def reprocess_days(
    spark: SparkSession,
    docs: DataFrame,
    target: str,
    start: str | dt.date,
    end: str | dt.date,
) -> list[dt.date]:
    """Rebuild the fact's dates ``start`` to ``end`` (inclusive) from ``docs``.

    Dates in the range with no rebuilt rows end empty; every other date keeps
    its stored rows.  Returns the dates that were emptied.
    """
    d1, d2 = parse_cutoff(start), parse_cutoff(end)
    if d1 is None or d2 is None or d2 < d1:
        raise ValueError("reprocess needs a date range start <= end")
    ensure_utc(spark)
    wh = Warehouse(target)
    run_id = new_run_id()
    parsed = parse_order_docs(docs.select(*column_names(ORDER_DOCS)))
    latest, _ = prepare_latest(parsed, None, wh.staging(run_id, "latest"))
    fact = conform(fact_order_uncast(latest), FACT_ORDER).where(
        F.col("order_date").between(F.lit(d1), F.lit(d2))
    )
    staged = stage(fact, wh.staging(run_id, "fact"), FACT_ORDER)
    present = {r["order_date"] for r in staged.select("order_date").distinct().collect()}
    write_fact_partitions(staged, wh.fact_order)
    in_range = [d1 + dt.timedelta(days=i) for i in range((d2 - d1).days + 1)]
    empty = [d for d in in_range if d not in present]
    clear_fact_dates(spark, wh.fact_order, empty)
    drop_run_staging(spark, wh.run_staging(run_id))
    return empty


def export_fact_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """Replace the unpartitioned export with every row of the stored fact."""
    wh = Warehouse(target)
    write_table(read_fact(spark, wh.fact_order), wh.fact_snapshot)
    return spark.read.schema(FACT_ORDER).parquet(wh.fact_snapshot)


def read_run_metrics(spark: SparkSession, target: str, run_id: str) -> DataFrame:
    """The metrics of one run as (metric, value) rows."""
    return (
        read_or_empty(spark, Warehouse(target).run_metrics, RUN_METRICS)
        .where(F.col("run_id") == run_id)
        .select("metric", "value")
    )
