"""Keep the clean table and its summaries current as feed records arrive.

The feed is read with Structured Streaming.  Repeated deliveries are dropped
by the stream's own deduplication state (point lookups per record, no table
scan), and every micro-batch is handled in ``foreachBatch``:

* **Ingest** (``FeedIngest``): one row per ``feed_id`` is appended to a staging
  table; with quarantine on, records that can never become clean rows go to
  their own table instead.
* **Clean** (``FeedCleaner``): the stream keeps one row per distinct report
  value and hands new ones to a ``CleanLedger``, which fills rows emitted
  earlier when a late record brings their industry.
* **Summaries**: each batch appends by how much it changed the groups it
  touched; a summary is the sum of these changes.
* **Rejections** (``FeedRejections``): records that cleaning drops, counted by
  reason and month; a late industry takes counts back in the same way.

A pipeline only ever adds files.  What a batch wrote is published in one step
together with the batch's number, so a batch that stopped half way leaves
nothing behind that anyone sees, and one that is handed over again after its
step does nothing.  The checkpoint lets a stopped stream resume where it left off.
After the whole feed is read, the clean table equals the batch cleaning job over
the distinct records, whatever the arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions import month_key, parse_month_day_year, year_of
from tidyframe.operators import aggregates as agg
from tidyframe.operators import cleaning
from tidyframe.plans import clean as cleaning_job
from tidyframe.plans.dashboard import FRACTION_SUMS, panel_rows, panel_values
from tidyframe.plans.feed import utc_date
from tidyframe.plans.ledger import DEFAULT_BUCKETS, CleanLedger
from tidyframe.schemas import CLEAN_SCHEMA, FEED_SCHEMA, REPORT_COLUMNS, REQUIRED_TEXT_COLUMNS
from tidyframe.sources.extract import to_extract
from tidyframe.sources.store import TableStore, Version
from tidyframe.sources.tables import table_path, write_snapshot
from tidyframe.workspace import fresh_path, shared_root

_FEED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)
_BATCH = "batch"

# Schemas of the tables the pipelines add to, by table name.
TABLE_SCHEMAS = {
    "staging": _FEED_DDL,
    "quarantine": "feed_id bigint, received_at timestamp, date string, reason string",
    "rejected": "reason string, event_month string, records bigint",
    "held": "company string, event_month string, records bigint",
    "donors": "company string",
}


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open the report feed at ``source`` (a folder, or a glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def source_path(folder: str) -> str:
    """Location of the report feed inside ``folder``, as a stream source path.

    The file stream source watches folders; a glob that matches the table's
    name works whether the table is one Parquet file or a folder of them.
    """
    return table_path(folder, "report_feed") + "*"


class _Pipeline:
    """A stream into the tables of one store, below ``workdir`` like its checkpoint."""

    def __init__(self, spark: SparkSession, workdir: str):
        shared_root(spark)
        self.spark = spark
        self.workdir = workdir.rstrip("/")
        self.store = TableStore(spark, f"{self.workdir}/tables")

    @property
    def checkpoint(self) -> str:
        return f"{self.workdir}/_checkpoint"

    def table(self, name: str) -> DataFrame:
        """A table the pipeline maintains (empty until a batch adds to it)."""
        return self.store.read(name, TABLE_SCHEMAS[name])

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Add one micro-batch and publish all it changes at once; a batch published before is skipped."""
        base = self.store.latest()
        if int(base.facts.get(_BATCH, -1)) < epoch_id:
            self.store.commit(base, add=self._added(base, batch), facts={_BATCH: str(epoch_id)})

    def _deduplicated(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["feed_id"])

    def _added(self, base: Version, batch: DataFrame) -> dict[str, list[str]]:
        """Write what ``batch`` adds to each table after version ``base``."""
        raise NotImplementedError

    def run(self, source: str, max_files_per_trigger: int | None = None, timeout: float | None = None) -> None:
        """Process everything available at ``source``, then stop; resumes from the checkpoint."""
        stream = self._deduplicated(read_feed_stream(self.spark, source, max_files_per_trigger))
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        finished = query.awaitTermination(timeout) if timeout else query.awaitTermination()
        if finished is False:
            query.stop()
            raise TimeoutError(f"feed stream did not finish within {timeout} seconds")
        if query.exception() is not None:
            raise query.exception()


class FeedIngest(_Pipeline):
    """Append each feed record once to ``staging``; optionally divert invalid ones to ``quarantine``.

    A record is invalid when its date text is present but not a valid
    month/day/year date (``bad_date``) or when it carries neither a count nor
    a percentage (``no_measures``).
    """

    def __init__(self, spark: SparkSession, workdir: str, quarantine: bool = False):
        super().__init__(spark, workdir)
        self.quarantine = quarantine

    def staged(self) -> DataFrame:
        return self.table("staging")

    def _added(self, base: Version, batch: DataFrame) -> dict[str, list[str]]:
        records = batch.select(*FEED_SCHEMA.fieldNames()).dropDuplicates(["feed_id"])
        if not self.quarantine:
            return {"staging": [self.store.write(records, "staging")]}
        bad_date = F.col("date").isNotNull() & parse_month_day_year("date").isNull()
        no_measures = F.col("total_laid_off").isNull() & F.col("percentage_laid_off").isNull()
        reason = F.when(bad_date, F.lit("bad_date")).when(no_measures, F.lit("no_measures"))
        records = records.withColumn("reason", reason).persist()
        try:
            invalid = records.where(F.col("reason").isNotNull()).select("feed_id", "received_at", "date", "reason")
            valid = records.where(F.col("reason").isNull()).drop("reason")
            return {
                "quarantine": [self.store.write(invalid, "quarantine")],
                "staging": [self.store.write(valid, "staging")],
            }
        finally:
            records.unpersist()


    def compact(self, file_bytes: int = 128 << 20) -> DataFrame:
        """Merge the small files that batches left in ``staging`` into fewer of about ``file_bytes``.

        Readers see the old or the new files; the old ones go at the end, so nothing may still be
        reading them then.  Returns a row per month of arrival (UTC): received_month, records and
        total_laid_off as read afterwards, and how many data files held the month's records before
        and after (files_before, files_after).
        """
        before = self.store.latest()
        files = write_snapshot(self._files_per_month(before, "files_before"), fresh_path(self.spark, "staging_files"))
        after = self.store.compact("staging", TABLE_SCHEMAS["staging"], file_bytes)
        if after.number > before.number:
            self.store.sweep()
        month = month_key(utc_date("received_at")).alias("received_month")
        totals = self.store.read("staging", TABLE_SCHEMAS["staging"], after).groupBy(month).agg(
            F.count("*").alias("records"), F.sum("total_laid_off").alias("total_laid_off")
        )
        return totals.join(files, "received_month").join(self._files_per_month(after, "files_after"), "received_month")

    def _files_per_month(self, version: Version, name: str) -> DataFrame:
        staging = self.store.read("staging", TABLE_SCHEMAS["staging"], version)
        file = F.col("_metadata.file_path").alias("file")
        held = staging.select(month_key(utc_date("received_at")).alias("received_month"), file).distinct()
        return held.groupBy("received_month").agg(F.count("*").alias(name))


class FeedRejections(_Pipeline):
    """Count the records that cleaning drops, by reason and event month.

    A record that lacks nothing but an industry is rejected until any record of its company
    brings one.  Such records are also kept as counts per company and month (``held``), and the
    first industry of a company takes its counts back.
    """

    def counts(self) -> DataFrame:
        """Rejected records now: reason, event_month and records; groups without any are absent."""
        totals = self.table("rejected").groupBy("reason", "event_month").agg(F.sum("records").alias("records"))
        return totals.where(F.col("records") > 0)

    def _added(self, base: Version, batch: DataFrame) -> dict[str, list[str]]:
        write = self.store.write
        records = cleaning_job.blank_industry_nulled(batch.dropDuplicates(["feed_id"]).select(*REPORT_COLUMNS))
        typed = cleaning_job.date_typed(cleaning_job.country_trimmed(records.withColumn("date_text", F.col("date"))))
        others, texts = ([c for c in cols if c != "industry"] for cols in (REPORT_COLUMNS, REQUIRED_TEXT_COLUMNS))
        incomplete = F.coalesce(cleaning.incomplete_condition(others, texts), F.lit(False))
        reason = (
            F.when(F.col("total_laid_off").isNull() & F.col("percentage_laid_off").isNull(), "no_measures")
            .when(F.col("date_text").isNotNull() & F.col("date").isNull(), "bad_date")
            .otherwise("missing_value")
        )
        # Records whose fate an industry decides are counted by company.
        waits_for = F.when(~incomplete & F.col("industry").isNull(), F.col("company")).alias("waits_for")
        month = month_key("date").alias("event_month")
        dropped = typed.where(incomplete | F.col("industry").isNull())
        counted = dropped.groupBy(waits_for, reason.alias("reason"), month).agg(F.count("*").alias("records"))
        known = self.store.read("donors", TABLE_SCHEMAS["donors"], base)
        offers = typed.where(F.col("company").isNotNull() & F.col("industry").isNotNull()).select("company").distinct()
        new_donors = write(offers.join(known, "company", "left_anti"), "donors")
        fresh = self.store.open([new_donors], TABLE_SCHEMAS["donors"])
        waiting = counted.where(F.col("waits_for").isNotNull()).withColumnRenamed("waits_for", "company")
        waiting = waiting.join(known.unionByName(fresh), "company", "left_anti")
        held = write(waiting.select("company", "event_month", "records"), "held")
        now_held = self.store.open([held], TABLE_SCHEMAS["held"])
        freed = self.store.read("held", TABLE_SCHEMAS["held"], base).join(fresh, "company", "left_semi")
        missing = F.lit("missing_value").alias("reason")
        changes = (
            counted.where(F.col("waits_for").isNull()).select("reason", "event_month", "records")
            .unionByName(now_held.select(missing, "event_month", "records"))
            .unionByName(freed.select(missing, "event_month", (-F.col("records")).alias("records")))
        )
        changes = changes.groupBy("reason", "event_month").agg(F.sum("records").alias("records"))
        return {"donors": [new_donors], "held": [held], "rejected": [write(changes, "rejected")]}


@dataclass(frozen=True)
class Summary:
    """A total kept current over the clean rows.

    ``contribute(rows, keep)`` turns clean rows into (keep..., keys...,
    measures...), ``finish`` turns the summed totals into the published table.
    ``keys`` and ``measures`` map names to types.
    """

    keys: dict[str, str]
    measures: dict[str, str]
    contribute: Callable[[DataFrame, list[str]], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _total(rows: DataFrame, keep: list[str], key: Column) -> DataFrame:
    return rows.select(*keep, key, F.col("total_laid_off").cast("bigint").alias("total_laid_off"))


SUMMARIES: dict[str, Summary] = {
    "country_totals": Summary(
        {"country": "string"},
        {"total_laid_off": "bigint"},
        lambda rows, keep: _total(rows, keep, F.col("country")),
        lambda totals: totals,
    ),
    "company_totals": Summary(
        {"company": "string"},
        {"total_laid_off": "bigint"},
        lambda rows, keep: _total(rows, keep, F.col("company")),
        lambda totals: totals,
    ),
    "industry_totals": Summary(
        {"industry": "string"},
        {"total_laid_off": "bigint"},
        lambda rows, keep: _total(rows, keep, F.col("industry")),
        lambda totals: totals,
    ),
    "monthly_running_total": Summary(
        {"dates": "string"},
        {"total_laid_off": "bigint"},
        lambda rows, keep: _total(rows, keep, month_key("date").alias("dates")),
        lambda totals: agg.running_total(totals, "dates", "total_laid_off", "rolling_total_layoffs"),
    ),
    "top_companies_per_year": Summary(
        {"company": "string", "years": "int"},
        {"total_laid_off": "bigint"},
        lambda rows, keep: rows.select(
            *keep,
            "company",
            year_of("date").alias("years"),
            F.col("total_laid_off").cast("bigint").alias("total_laid_off"),
        ),
        lambda totals: agg.top_ranks(totals.where(F.col("years").isNotNull()), ["years"], "total_laid_off", 3).select(
            "company", "years", "total_laid_off", "ranking"
        ),
    ),
    "dashboard": Summary(
        {"panel": "string", "dim1": "string", "dim2": "string"},
        {"amount": "bigint", **FRACTION_SUMS},
        lambda rows, keep: panel_rows(to_extract(rows, keep), keep),
        panel_values,
    ),
}


class FeedCleaner(_Pipeline):
    """Maintain the clean table (and any of ``SUMMARIES``) from the feed; see the module notes."""

    def __init__(
        self, spark: SparkSession, workdir: str, summaries: Iterable[str] = (), buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, workdir)
        unknown = set(summaries) - set(SUMMARIES)
        if unknown:
            raise ValueError(f"unknown summaries: {sorted(unknown)}")
        self.summaries = list(summaries)
        self.ledger = CleanLedger(self.store, buckets)

    def _deduplicated(self, stream: DataFrame) -> DataFrame:
        # Copies of a feed record repeat the whole row, so one row per report
        # value is also one row per record's value.
        return stream.select(*REPORT_COLUMNS).dropDuplicates(REPORT_COLUMNS)

    def clean_table(self) -> DataFrame:
        """The clean rows of all batches so far."""
        return self.ledger.clean_rows()

    def table(self, name: str) -> DataFrame:
        """The published form of one of the pipeline's summaries."""
        spec = SUMMARIES[name]
        changes = self.store.read(name, self._change_columns(spec))
        return spec.finish(self._sum(spec, changes).where(F.col("reports") > 0).drop("reports"))

    def _added(self, base: Version, batch: DataFrame) -> dict[str, list[str]]:
        added = self.ledger.changes(base, batch.select(*REPORT_COLUMNS).dropDuplicates())
        new = self.store.open([*added["settled"], *added["filled"]], CLEAN_SCHEMA)
        rows = new.withColumn("reports", F.lit(1).cast("bigint"))
        if "unfilled" in added:
            gone = self.store.open(added["unfilled"], CLEAN_SCHEMA)
            rows = rows.unionByName(gone.withColumn("reports", F.lit(-1).cast("bigint")))
        for name in self.summaries:
            spec = SUMMARIES[name]
            parts = spec.contribute(rows, ["reports"])
            signed = {m: F.when(F.col("reports") < 0, -F.col(m)).otherwise(F.col(m)) for m in spec.measures}
            added[name] = [self.store.write(self._sum(spec, parts.withColumns(signed)), name)]
        return added

    @staticmethod
    def _change_columns(spec: Summary) -> str:
        """Columns of a summary's changes: its keys and measures, and by how many reports a group grew."""
        return ", ".join(f"{name} {kind}" for name, kind in {**spec.keys, **spec.measures, "reports": "bigint"}.items())

    @staticmethod
    def _sum(spec: Summary, parts: DataFrame) -> DataFrame:
        sums = {**spec.measures, "reports": "bigint"}
        return parts.groupBy(*spec.keys).agg(*(F.sum(F.col(m)).cast(kind).alias(m) for m, kind in sums.items()))
