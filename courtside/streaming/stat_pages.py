"""Load statistics lines continuously as crawled pages arrive.

Pages are read with Structured Streaming from a landing folder.  Each
micro-batch is handled with ``foreachBatch``:

1. the batch's usable pages are parsed once (table rows of statistics pages,
   drop-down options of the others) and staged, partitioned by cohort and
   batch id;
2. the run's sources are derived from the staged navigation options, and the
   source cohorts that are not stored yet, not emitted yet, and touched by
   this batch (all of them when new navigation arrived) are assessed on their
   staged pages (latest usable fetch per URL, pages 1..L present with a table
   in every family);
3. the lines of newly complete cohorts are appended to the family tables,
   partitioned by batch id.

Every write replaces only the partition of its own batch id, and "already
emitted" is computed from earlier batch ids only, so a batch replayed after
a restart rewrites exactly the same output: no repeated and no missing rows.
The stream's checkpoint keeps which files have been read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside import model
from courtside.plans import ingest as IG
from courtside.plans import pages as PG
from courtside.plans.store import Store
from courtside.session import run_folder
from courtside.sources import crawl as CR
from courtside.sources import html as H
from courtside.sources import sinks
from courtside.session import materialize

MAX_PRUNED_COHORTS = 64
META_SCHEMA = ("page_id long, url string, fetched_at timestamp, usable boolean, "
               "competition string, season int, batch_id long")


class StatPageStream:
    """State folders and the per-batch logic of one streaming load."""

    def __init__(self, spark: SparkSession, store_root: str, out: str,
                 year: int = PG.DEFAULT_YEAR):
        self.spark, self.out, self.year = spark, out.rstrip("/"), year
        self.stored = self._starting_cohorts(store_root)

    def _path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        return IG.read_if_present(self.spark, self._path(name), schema)

    def _starting_cohorts(self, store_root: str) -> DataFrame:
        """Cohorts stored when the stream first started, kept with its progress for restarts."""
        name, schema = "starting_cohorts", "competition string, season int"
        if not self._read(name, schema).inputFiles():
            cohorts = Store(self.spark, store_root).per36.select(*model.COHORT).distinct()
            cohorts.coalesce(1).write.mode("overwrite").parquet(self._path(name))  # one file, so whole or absent
        return self._read(name, schema)

    def stage(self, batch: DataFrame, batch_id: int) -> tuple[list[tuple] | None, bool]:
        """Parse the batch's pages once and stage the results.

        Page metadata and parsed rows are partitioned by cohort (taken from
        the statistics URL) and batch id, so later batches read only the
        cohorts they need.  Returns the cohorts this batch touched and
        whether it brought navigation options.
        """
        ok = ((F.col("http_status") == 200) & F.col("html").isNotNull()
              & CR.complete_html(F.col("html")))
        base, _, _ = CR.stats_page_key(F.col("url"))
        comp, season = CR.cohort_of_stats_url(base)
        pages = batch.select("page_id", "url", "fetched_at", "html", ok.alias("usable"),
                             comp.alias("competition"), season.alias("season"))
        pages = pages.transform(materialize)
        bid = F.lit(batch_id).cast("long").alias("batch_id")
        parts = ["competition", "season", "batch_id"]
        meta = pages.select("page_id", "url", "fetched_at", "usable", "competition", "season", bid)
        sinks.append_partitions(meta, self._path("staged_meta"), parts)
        good = H.spread(pages).where("usable")
        stats = good.where(CR.stats_page(F.col("url")))
        rows = (H.table_rows(stats)
                .join(stats.select("page_id", "competition", "season"), "page_id")
                .withColumn("batch_id", bid))
        sinks.append_partitions(rows, self._path("staged_rows"), parts)
        opts = H.options(good.where(~CR.stats_page(F.col("url")))).withColumn("batch_id", bid)
        opts = opts.transform(materialize)
        sinks.append_partitions(opts, self._path("staged_options"), ["batch_id"])
        # A handful of cohorts become a partition filter; a batch touching
        # more than MAX_PRUNED_COHORTS simply assesses every source.
        cohorts = (stats.select("competition", "season").distinct()
                   .limit(MAX_PRUNED_COHORTS + 1).collect())
        touched = [(r.competition, r.season) for r in cohorts]
        navigation = opts.limit(1).count() > 0
        return (None if len(touched) > MAX_PRUNED_COHORTS else touched), navigation

    def emit(self, batch_id: int, touched: list[tuple] | None, drained: bool = False) -> None:
        """Append the lines of cohorts that became complete with this batch.

        ``touched`` limits the work to the cohorts whose pages arrived in this
        batch; ``None`` (new navigation arrived) assesses every source.  Which
        world event is a source shows only when the navigation of all events is
        there, so until then, or until the stream is ``drained``, none is emitted.
        """
        cohort_filter = F.lit(True)
        if touched is not None:
            if not touched:
                return
            cohort_filter = F.lit(False)
            for comp, season in touched:
                cohort_filter = cohort_filter | ((F.col("competition") == comp)
                                                 & (F.col("season") == season))
        meta = self._read("staged_meta", META_SCHEMA).where(F.col("batch_id") <= batch_id)
        nav_meta = meta.where(F.col("competition").isNull())
        stats_meta = meta.where(cohort_filter)
        current = CR.latest_fetches(
            nav_meta.unionByName(stats_meta).where("usable")
            .select("url", "fetched_at", "page_id", F.lit(200).alias("http_status"),
                    F.lit("</html>").alias("html")))
        urls = current.select("page_id", "url")
        opts = (self._read("staged_options", _schema_text(H.OPTIONS) + ", batch_id long")
                .where(F.col("batch_id") <= batch_id)
                .join(urls, "page_id").select("page_id", "url", "label", "option_no", "text",
                                              "value"))
        manifest = CR.source_manifest(opts, self.year)
        # What a drained stream adds has a negative id, which no batch gets.
        own_id = -batch_id - 2 if drained else batch_id
        emitted = self._emitted_before(own_id)
        sources = IG.run_sources(manifest)
        if not drained and self._known_events(opts) < len(CR.WORLD_EVENTS):
            sources = sources.where(~F.col("competition").isin(*CR.WORLD_EVENTS))
        sources = (sources
                   .join(self.stored, model.COHORT, "left_anti")
                   .join(emitted, model.COHORT, "left_anti")
                   .where(cohort_filter))
        rows_schema = _schema_text(H.TABLE_ROWS) + ", competition string, season int, batch_id long"
        rows = (self._read("staged_rows", rows_schema)
                .where((F.col("batch_id") <= batch_id) & cohort_filter)
                .drop("batch_id", "competition", "season")
                .join(urls.select("page_id"), "page_id", "left_semi"))
        base, _, _ = CR.stats_page_key(F.col("url"))
        src_urls = urls.withColumn("base", base).join(sources.select("base"), "base",
                                                      "left_semi").drop("base")
        status = IG.page_status(rows, src_urls, sources)
        readiness = IG.cohort_readiness(status, sources)
        ready = readiness.where(F.col("reason").isNull()).select(*model.COHORT, "last_page")
        lines = PG.cohort_stat_rows(rows, src_urls).join(ready, model.COHORT)
        lines = lines.where(F.col("page") <= F.col("last_page")).drop("last_page")
        conformed = PG.conform_stats(PG.first_line_per_key(lines)).transform(materialize)
        bid = F.lit(own_id).cast("long").alias("batch_id")
        for family in ("Misc_Stats", "Advanced_Stats", "Per_36"):
            df = PG.conform_family(conformed, family).withColumn("batch_id", bid)
            sinks.append_partitions(df, self._path(model.FAMILY_TABLES[family]), ["batch_id"])

    def _emitted_before(self, batch_id: int) -> DataFrame:
        per36 = self._read("per36_lines", "competition string, season int, batch_id long")
        before = F.col("batch_id") < batch_id if batch_id >= 0 else F.col("batch_id") != batch_id
        return per36.where(before).select(*model.COHORT).distinct()

    @staticmethod
    def _known_events(options: DataFrame) -> int:
        """World events whose navigation has arrived."""
        seen = [F.bool_or(F.col("url").contains(f"/{event}/")).alias(event) for event in CR.WORLD_EVENTS]
        return sum(bool(known) for known in options.where("label = 'Year:'").agg(*seen).first())

    def finish(self) -> None:
        """Emit what waited for navigation that isn't in the crawl; call it once all pages have arrived."""
        last = self._read("staged_meta", META_SCHEMA).agg(F.max("batch_id")).first()[0]
        if last is not None:
            self.emit(last, None, drained=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        touched, navigation = self.stage(batch, batch_id)
        self.emit(batch_id, None if navigation else touched)

    def lines(self) -> DataFrame:
        """All emitted lines as ``family, stat_id, competition, season, player_id``."""
        parts = []
        for family, table in model.FAMILY_TABLES.items():
            df = self._read(table, "stat_id long, competition string, season int, "
                                   "player_id long, batch_id long")
            parts.append(df.select(F.lit(family).alias("family"), *model.STAT_KEY, "player_id"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _schema_text(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def start(spark: SparkSession, landing: str, store_root: str, out: str,
          year: int = PG.DEFAULT_YEAR, glob: str | None = None,
          max_files_per_trigger: int | None = None, available_now: bool = True
          ) -> tuple[StreamingQuery, StatPageStream]:
    """Start the streaming load of pages landing in the folder ``landing``.

    ``out`` holds the staged pages, the family tables and the stream
    checkpoint; restarting with the same ``out`` resumes where it stopped.
    """
    job = StatPageStream(spark, store_root, out, year)
    reader = spark.readStream.schema(model.CRAWL)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    writer = (stream.writeStream.foreachBatch(job.process)
              .option("checkpointLocation", f"{job.out}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start(), job


def stream_stat_pages(spark: SparkSession, root: str, out: str | None = None,
                      year: int = PG.DEFAULT_YEAR) -> DataFrame:
    """Stream the store's crawl table through the load until it is drained.

    Returns the emitted lines; with all pages arrived they equal the batch
    page load's.
    """
    out = (out or run_folder(spark, "stream")).rstrip("/")
    table = f"{root}/crawl_pages.parquet"
    one_file = all(f.endswith("/crawl_pages.parquet") for f in spark.read.parquet(table).inputFiles())
    query, job = (start(spark, root, root, out, year, glob="crawl_pages.parquet") if one_file
                  else start(spark, table, root, out, year))
    query.awaitTermination()
    job.finish()
    return job.lines()
