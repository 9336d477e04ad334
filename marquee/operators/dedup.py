"""De-duplication of weekly fact rows.

A chart week can be delivered twice (two request dates fall in one
Monday-Sunday week), a row can be stored twice, and a title can appear twice
on one page.  Within a period each (area, week, title) counts once: the row
with the smallest request date, then list position, then the earliest load.
A week whose two request dates fall in two quarters stays in both, because
the period is that of the request date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.schemas import FACT_COLUMNS, FACT_KEY


Order = Sequence[tuple[str, bool]]


def first_per_key(df: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Keep one row per ``key``: the first under ``order``, a list of
    (column, nulls_last) pairs, all ascending.

    Written as ``min`` over a struct whose leading fields are the ordering,
    which is an ordinary aggregate: every map task first reduces its own
    rows to one per key, so any number of copies of one row (or of one key)
    collapses before the shuffle and no task ever holds a hot group.
    """
    payload = [c for c in df.columns if c not in key]
    ordered = dict(order)
    fields = []
    for c, nulls_last in order:
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_no_{c}"))
        fields.append(F.col(c))
    # a column of the ordering is its own payload: sent once, not twice
    rest = [F.col(c) for c in payload if c not in ordered]
    first = F.min(F.struct(*fields, *rest)).alias("_first")
    return df.groupBy(*key).agg(first).select(*key, *[F.col("_first").getField(c).alias(c) for c in payload])


def gathered(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The distinct rows of ``df``, those of one ``key`` in one partition.

    Aggregates by ``key`` and further columns then need no shuffle of their own.  Each
    map task first combines copies of a row and sends the key once for all its rows.
    A key's distinct rows must fit into memory, as a title's weeks of one quarter do.
    """
    rest = [c for c in df.columns if c not in key]
    rows = df.groupBy(*key).agg(F.collect_set(F.struct(*rest)).alias("_rows"))
    return rows.select(*key, F.inline("_rows")).select(*df.columns)


# Remaining columns, so that rows equal on the precedence still pick one
# winner whatever their order: a known release date or lifetime figure first.
TIE_BREAKS = [("open_date", True), ("audience_cum", True), ("movie_code", False),
              ("audience", False), ("sales", False), ("screens", False), ("show_range", False)]

# Precedence of stored fact rows: request date, list position, load time.
FACT_ORDER = [("request_date", True), ("pos", True), ("loaded_at", True), *TIE_BREAKS]

# Precedence over stored and page rows: date, position, stored first, then time.
COMBINED_ORDER = [("request_date", True), ("pos", True), ("_src", True), ("_ts", True),
                  *TIE_BREAKS]


def fact_key(key: str = "title") -> list[str]:
    return [c if c != "title" else key for c in FACT_KEY]


def drop_replayed_weeks(facts: DataFrame, key: str = "title", keep: Sequence[str] = ()
                        ) -> DataFrame:
    """One fact row per (area, year, quarter, week, ``key``); see the module notes.

    ``key`` is ``title`` (exact comparison) or ``movie_code``.  ``keep`` names
    extra input columns to carry through (``loaded_at`` for compaction).
    """
    out_cols = list(FACT_COLUMNS) + [c for c in keep if c not in FACT_COLUMNS]
    cols = list(dict.fromkeys(out_cols + ["loaded_at"]))
    return first_per_key(facts.select(*cols), fact_key(key), FACT_ORDER).select(*out_cols)


def combined_fact_rows(stored: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Stored facts and typed page rows in one frame with their precedence columns.

    ``_src`` is 0 for stored rows and 1 for page rows, so that at equal
    request date and position a stored row wins; ``_ts`` is the load or fetch
    time that breaks the remaining ties.
    """
    s = stored.select(*FACT_COLUMNS, F.lit(0).alias("_src"), F.col("loaded_at").alias("_ts"))
    p = page_rows.select(*FACT_COLUMNS, F.lit(1).alias("_src"), F.col("fetched_at").alias("_ts"))
    return s.unionByName(p)


def dedup_combined(rows: DataFrame, key: str = "title") -> DataFrame:
    """De-duplicate the output of :func:`combined_fact_rows`."""
    return first_per_key(rows, fact_key(key), COMBINED_ORDER).select(*FACT_COLUMNS)


def replay_audit(facts: DataFrame) -> DataFrame:
    """Rows in, rows kept and dropped, and replayed weeks per area and quarter.

    Each fact key keeps exactly one row, so rows kept is the number of
    distinct keys.  Everything is counted with aggregates that combine
    map-side, so copies of one row never gather in one task.
    """
    period = ["area_code", "year", "quarter"]
    per_key = facts.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("_n"))
    kept = (per_key.groupBy(*period)
            .agg(F.sum("_n").alias("rows_in"), F.count(F.lit(1)).alias("rows_kept")))
    replayed = (facts.select(*period, "week_start", "request_date").distinct()
                .groupBy(*period, "week_start").agg(F.count(F.lit(1)).alias("_dates"))
                .groupBy(*period).agg(F.count_if(F.col("_dates") >= 2).alias("replayed_weeks")))
    return (kept.join(replayed, period, "left")
            .select(*period, "rows_in", "rows_kept",
                    (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"),
                    F.coalesce("replayed_weeks", F.lit(0)).cast("bigint").alias("replayed_weeks")))
