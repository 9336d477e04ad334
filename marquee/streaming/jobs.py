"""Streaming loads of weekly pages and movie detail responses.

Pages are read with ``readStream`` and an explicit schema.  Each micro-batch
is handled by ``foreachBatch``:

1. the batch's pages are parsed and landed in a table partitioned by
   period, group of areas and batch id; a replayed batch id rewrites its own
   partitions, so a restart from the checkpoint never lands a page twice;
2. for the groups of areas that the batch touches in a period, fact rows, rejects,
   totals and the ranking are recomputed from every landed page of theirs plus the
   stored facts, and replace the old ones.

Recomputing whole parts is what makes the result independent of arrival
order and batch split: a retry fetched earlier but landing later replaces
the rows of its twin, and a replayed week changes nothing.  The work per
batch is bounded by the touched parts, not by the whole history.

Detail responses are folded into the movie dimension by taking, per code,
the latest usable fetch over the current dimension and the batch; the
dimension is republished as a new snapshot after each batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from marquee.operators import dedup, genres, ranking
from marquee.plans import inputs
from marquee.schemas import (DETAIL_PAGES, ENTRY, FACT_COLUMNS, RANKING, REJECTS, TOTALS, WEEKLY_FACTS,
                             WEEKLY_PAGES)
from marquee.session import fresh_dir
from marquee.sources import detail_pages as detail_src
from marquee.sources import snapshots, tables
from marquee.sources.periods import PART_COLUMNS, Part, PeriodTable, area_group, in_parts
from marquee.sources.weekly_pages import (choose_retries, entry_rejects, flatten, page_rejects,
                                          parse_pages, typed, usable_pages, with_entry_reason)

LANDED_COLUMNS = ["page_id", "area_code", "request_date", "fetched_at", "http_status",
                  "reason", "show_range", "entries"]
QUARANTINE_COLUMNS = ["page_id", "area_code", "request_date", "pos", "reason"]
LANDED = (StructType([field for field in WEEKLY_PAGES if field.name != "body"])
          .add("reason", StringType()).add("show_range", StringType()).add("entries", ArrayType(ENTRY))
          .add("year", IntegerType()).add("quarter", IntegerType()).add("area_group", IntegerType())
          .add("batch_id", LongType()))


class PageStream:
    """The tables one weekly-page stream maintains below ``root``."""

    def __init__(self, spark: SparkSession, root: str, stored_facts: DataFrame):
        self.spark = spark
        self.root = root
        self.stored = stored_facts
        self.landed = f"{root}/landed"
        self.facts = PeriodTable(spark, f"{root}/facts", StructType([f for f in WEEKLY_FACTS if f.name in FACT_COLUMNS]))
        self.quarantine = PeriodTable(spark, f"{root}/quarantine", REJECTS)
        self.totals = PeriodTable(spark, f"{root}/totals", TOTALS)
        self.ranking = PeriodTable(spark, f"{root}/ranking", RANKING)
        self.checkpoint = f"{root}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.land(batch, batch_id)
        if touched:
            # the first batch also builds everything that is stored already
            self.rebuild(touched if self.ranking.exists() else None)

    def land(self, batch: DataFrame, batch_id: int) -> list[Part]:
        """Parse and land the batch's pages; return the parts it touches."""
        if batch.isEmpty():
            return []
        parsed = (parse_pages(batch)
                  .withColumn("year", F.year("request_date"))
                  .withColumn("quarter", F.quarter("request_date"))
                  .withColumn("area_group", area_group())
                  .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
                  .select(*LANDED.fieldNames()))
        snapshots.overwrite_partitions(parsed, self.landed, [*PART_COLUMNS, "batch_id"])
        return [tuple(row) for row in self.landed_pages().where(F.col("batch_id") == int(batch_id))
                .select(*PART_COLUMNS).distinct().collect()]

    def landed_pages(self) -> DataFrame:
        return snapshots.read_or_empty(self.spark, self.landed, LANDED)

    def rebuild(self, parts: list[Part] | None) -> None:
        """Recompute facts, rejects, totals and ranking of the given parts, or of everything.

        The ranking comes last: once it exists, a first build has finished.
        """
        # A batch touches a few quarters at most; as a literal predicate they
        # prune the landed and stored tables to those partitions.
        landed, stored = self.landed_pages(), self.stored
        if parts is not None:
            landed, stored = landed.where(in_parts(parts, F.col("area_group"))), stored.where(in_parts(parts))
        # A page landed by two batches (a rerun) counts once.
        pages = dedup.first_per_key(landed.select(*LANDED_COLUMNS, "batch_id"),
                                    ["page_id"], [("batch_id", True)]).select(*LANDED_COLUMNS)
        # Rejects, new facts and totals all read the flattened entries; keeping
        # them for the three writes parses and flattens the pages once.
        entries = with_entry_reason(flatten(choose_retries(usable_pages(pages)))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = typed(entries)
            rejects = (page_rejects(pages).unionByName(entry_rejects(entries))
                       .withColumns({"year": F.year("request_date"), "quarter": F.quarter("request_date")}))
            self.quarantine.replace(rejects, parts)
            self.facts.replace(inputs.new_fact_rows(rows, stored), parts)
            self.totals.replace(inputs.totals_from(stored, rows), parts)
        finally:
            entries.unpersist()
        fresh = self.totals.read()
        self.ranking.replace(ranking.quarter_ranking(fresh if parts is None else fresh.where(in_parts(parts))), parts)

    def next_load_id(self) -> int:
        """A new negative batch id: streams count theirs up from 0, so they never meet."""
        return min(0, self.landed_pages().agg(F.min("batch_id")).first()[0] or 0) - 1

    def load(self, pages: DataFrame) -> None:
        """Apply one batch of pages outside a stream, exactly as a micro-batch would."""
        self.process(pages, self.next_load_id())
        self.build_stored()

    def build_stored(self) -> None:
        """Build the tables from the stored facts if no batch has done so."""
        if not self.ranking.exists():
            self.rebuild(None)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process every page file under ``source`` and stop (restartable from the checkpoint).

        The first batch also builds everything that is stored; without any
        page that happens at the end.
        """
        reader = self.spark.readStream.schema(WEEKLY_PAGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        query = (reader.parquet(source).writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        self.build_stored()


def run_page_stream(spark: SparkSession, source: str, stored_facts: DataFrame, root: str,
                    max_files_per_trigger: int | None = None) -> PageStream:
    stream = PageStream(spark, root, stored_facts)
    stream.run(source, max_files_per_trigger)
    return stream


def _stream_folder(spark: SparkSession, folder: str, label: str) -> PageStream:
    return run_page_stream(spark, tables.stream_path(folder, "weekly_pages"),
                           tables.weekly_facts(spark, folder), fresh_dir(spark, label))


def stream_weekly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """New de-duplicated fact rows, maintained while pages stream in."""
    return _stream_folder(spark, folder, "stream-facts").facts.read().select(*FACT_COLUMNS)


def stream_payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected pages and entries, maintained while pages stream in."""
    return _stream_folder(spark, folder, "stream-quarantine").quarantine.read().select(*QUARANTINE_COLUMNS)


def stream_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-area quarterly title totals kept current while pages stream in."""
    return _stream_folder(spark, folder, "stream-totals").totals.read()


def stream_quarter_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each area and quarter's top 10 titles kept current while pages stream in."""
    return _stream_folder(spark, folder, "stream-ranking").ranking.read()


class DetailStream:
    """The movie dimension and detail rejects maintained from streamed responses."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dimension = f"{root}/dimension"
        self.quarantine = f"{root}/quarantine"
        self.checkpoint = f"{root}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        snapshots.overwrite_partitions(
            detail_src.rejects(batch).withColumn("batch_id", F.lit(int(batch_id))),
            self.quarantine, ["batch_id"])
        current = snapshots.latest_snapshot(self.spark, self.dimension)
        records = detail_src.usable_records(batch)
        if current is not None:
            records = records.unionByName(self.spark.read.parquet(current).select(*records.columns))
        merged = detail_src.current_per_code(records)
        snapshots.write_snapshot(merged, self.dimension)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        reader = self.spark.readStream.schema(DETAIL_PAGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        query = (reader.parquet(source).writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()


def run_detail_stream(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None) -> DetailStream:
    stream = DetailStream(spark, root)
    stream.run(source, max_files_per_trigger)
    return stream


def stream_movie_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The movie dimension kept current while detail responses stream in."""
    s = run_detail_stream(spark, tables.stream_path(folder, "detail_pages"),
                          fresh_dir(spark, "stream-detail"))
    latest = snapshots.latest_snapshot(spark, s.dimension)
    if latest is None:
        return spark.createDataFrame([], "movie_code string, title string, open_date date, "
                                         "genres array<string>, fetch_id bigint")
    return spark.read.parquet(latest).select(*detail_src.DIMENSION_COLUMNS)


def stream_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Genre counts per area and quarter over the totals and dimension the streams keep.

    Both streams run into one folder; the counts are then taken from the
    totals table and the newest dimension snapshot, so they reflect every
    page and detail response landed so far.  A detail response can change
    the genres of codes in any period, so the counts are derived from the
    two maintained tables on read rather than kept per touched period.
    """
    root = fresh_dir(spark, "stream-genres")
    pages = run_page_stream(spark, tables.stream_path(folder, "weekly_pages"),
                            tables.weekly_facts(spark, folder), f"{root}/pages")
    details = run_detail_stream(spark, tables.stream_path(folder, "detail_pages"),
                                f"{root}/details")
    latest = snapshots.latest_snapshot(spark, details.dimension)
    dimension = (spark.read.parquet(latest) if latest is not None else
                 spark.createDataFrame([], "movie_code string, genres array<string>"))
    return genres.genre_counts(pages.totals.read(), dimension.select("movie_code", "genres"))
