"""Tables kept by period and group of areas, whose readers only see finished writes.

The files of a part lie in ``year=/quarter=/area_group=/write=``.  A write adds files in new
folders and deletes none.  Then it publishes a manifest, a small file that says which write
holds each part, by renaming it into place.  A write that stops at any point
before that leaves readers with the old rows, whole; repeating it finishes the job.
Files that no manifest names any more stay until the storage's own rules remove them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from marquee.sources.snapshots import file_system

AREA_GROUPS = 8
PART_COLUMNS = ["year", "quarter", "area_group"]
MANIFESTS = "_manifests"

Part = tuple[int, ...]


def area_group(groups: int = AREA_GROUPS) -> Column:
    """The group that an area's rows are kept in."""
    return F.pmod(F.xxhash64("area_code"), F.lit(groups)).cast("int")


def in_parts(parts: Iterable[Part], group: Column | None = None) -> Column:
    """Whether a row with area_code, year and quarter belongs to one of the parts.

    The tests on year and quarter reach the scan and prune partitions there, as do
    those on a stored ``group``; by default it is worked out from the area.
    """
    group = area_group() if group is None else group
    by_period: dict[Part, list[int]] = {}
    for part in sorted(set(parts)):
        by_period.setdefault(part[:2], []).extend(part[2:])
    found = F.lit(False)
    for (year, quarter), own in by_period.items():
        period = (F.col("year") == year) & (F.col("quarter") == quarter)
        found = found | (period & group.isin(own) if own else period)
    return found


def folder_of(part: Part) -> str:
    return "/".join(f"{name}={value}" for name, value in zip(PART_COLUMNS, part))


class PeriodTable:
    """One such table below ``root``; ``schema`` includes area_code, year and quarter.

    A part is (year, quarter, area group), or (year, quarter) for all groups of a period.
    ``groups`` must stay the same for a table's whole life.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, groups: int = AREA_GROUPS):
        self.spark, self.root, self.schema, self.groups = spark, root.rstrip("/"), schema, groups

    def _manifest_names(self) -> list[str]:
        files, folder = file_system(self.spark, f"{self.root}/{MANIFESTS}")
        if not files.exists(folder):
            return []
        names = (status.getPath().getName() for status in files.listStatus(folder))
        return sorted(name for name in names if name.endswith(".json"))

    def exists(self) -> bool:
        """Whether any write has been published, be it one without rows."""
        return bool(self._manifest_names())

    def folders(self) -> dict[str, str]:
        """The write that holds each part, by the part's folder."""
        names = self._manifest_names()
        if not names:
            return {}
        files, path = file_system(self.spark, f"{self.root}/{MANIFESTS}/{names[-1]}")
        stream = files.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self) -> DataFrame:
        """All published rows; none, with the right columns, if nothing has been published."""
        paths = [f"{self.root}/{part}/write={write}" for part, write in self.folders().items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType(list(self.schema)).add("area_group", IntegerType()).add("write", StringType())
        return (self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
                .select(*self.schema.fieldNames()))

    def replace(self, rows: DataFrame, parts: Iterable[Part] | None = None) -> None:
        """Make ``rows`` the whole content of the given parts, or of the table.

        Rows may be derived from what :meth:`read` returns.  All of them must lie in ``parts``.
        """
        write = uuid.uuid4().hex
        self._write_files(rows, write)
        kept = {} if parts is None else self.folders()
        for gone in map(folder_of, parts or ()):
            kept = {part: by for part, by in kept.items() if not f"{part}/".startswith(f"{gone}/")}
        self._publish({**kept, **dict.fromkeys(self._written_parts(write), write)})

    def _write_files(self, rows: DataFrame, write: str) -> None:
        # rebalancing gives a part few files, and cuts large parts into several
        (rows.select(*self.schema.fieldNames(), area_group(self.groups).alias("area_group"), F.lit(write).alias("write"))
         .hint("rebalance", *PART_COLUMNS)
         .write.mode("append").partitionBy(*PART_COLUMNS, "write").parquet(self.root))

    def _written_parts(self, write: str) -> list[str]:
        files, pattern = file_system(self.spark, f"{self.root}/*/*/*/write={write}")
        parents = (status.getPath().getParent() for status in files.globStatus(pattern) or [])
        return ["/".join([p.getParent().getParent().getName(), p.getParent().getName(), p.getName()]) for p in parents]

    def _publish(self, folders: dict[str, str]) -> None:
        last = self._manifest_names()[-1:]
        number = int(last[0].removesuffix(".json")) + 1 if last else 0
        files, draft = file_system(self.spark, f"{self.root}/{MANIFESTS}/{uuid.uuid4().hex}.draft")
        out = files.create(draft)
        out.write(bytearray(json.dumps(folders, indent=0).encode()))
        out.close()
        _, final = file_system(self.spark, f"{self.root}/{MANIFESTS}/{number:012d}.json")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another write to {self.root} was published at the same time")
