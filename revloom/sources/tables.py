"""A bundle of CRM tables read from one folder.

``CrmTables.from_exports`` reads the raw exports and conforms them inside the
query plan; ``CrmTables.from_typed`` reads tables already written by the
conform jobs, which is how large deployments should run: conform once, then
let every metric scan typed, pruned columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revloom.session import use_utc
from revloom.sources.conform import (
    conform_companies,
    conform_contacts,
    conform_deals,
    conform_engagements,
)
from revloom.sources.dimensions import load_owners, load_stages
from revloom.sources.raw import LIFECYCLE_STAGES, read_export


@dataclass
class CrmTables:
    spark: SparkSession
    path: str
    typed: bool = False
    fmt: str = "parquet"
    #: Intermediate tables that several reports of one run read.
    shared: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_exports(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "CrmTables":
        use_utc(spark)
        return cls(spark, path.rstrip("/"), typed=False, fmt=fmt)

    @classmethod
    def from_typed(cls, spark: SparkSession, path: str) -> "CrmTables":
        use_utc(spark)
        return cls(spark, path.rstrip("/"), typed=True)

    def raw(self, name: str) -> DataFrame:
        """The raw export ``name`` with its declared schema."""
        suffix = ".parquet" if self.fmt == "parquet" else ""
        return read_export(self.spark, f"{self.path}/{name}{suffix}", name, self.fmt)

    def _typed(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    @cached_property
    def deals(self) -> DataFrame:
        return self._typed("deals") if self.typed else conform_deals(self.raw("deals"))

    @cached_property
    def contacts(self) -> DataFrame:
        return self._typed("contacts") if self.typed else conform_contacts(self.raw("contacts"))

    @cached_property
    def companies(self) -> DataFrame:
        return self._typed("companies") if self.typed else conform_companies(self.raw("companies"))

    @cached_property
    def engagements(self) -> DataFrame:
        return self._typed("engagements") if self.typed else conform_engagements(self.raw("engagements"))

    @cached_property
    def owners(self) -> DataFrame:
        return self._typed("owners") if self.typed else load_owners(self.raw("owners"))

    @cached_property
    def stages(self) -> DataFrame:
        return self._typed("stages") if self.typed else load_stages(self.raw("stage_defs"))

    @cached_property
    def associations(self) -> DataFrame:
        return self._typed("associations") if self.typed else self.raw("associations")


# How many times each report scans each fact table; owners and stages are small dimensions.
REPORT_SCANS = {
    "executive": {"deals": 1}, "pipeline": {"deals": 3}, "revenue": {"deals": 2}, "funnel": {"contacts": 2},
    "team": {"deals": 1}, "closed_lost": {"deals": 1}, "forecast": {"deals": 1},
    "meetings": {"deals": 1, "engagements": 1}, "activity": {"engagements": 1},
}


# What reports read of the wide fact tables; texts and other details need not be conformed for them.
REPORT_FIELDS = {
    "contacts": ["id", "createdate", "lifecyclestage", "hs_analytics_source", *[f"hs_lifecyclestage_{s}_date" for s in LIFECYCLE_STAGES]],
    "engagements": ["activity_type", "id", "hs_owner_id", "hs_timestamp", "hs_createdate", "hs_lastmodifieddate", "hs_meeting_start_time"],
}


def tables_to_write(reports: list[str]) -> list[str]:
    """Fact tables the given reports scan more than once: worth conforming and writing first."""
    scans: dict[str, int] = {}
    for r in reports:
        for name, n in REPORT_SCANS[r].items():
            scans[name] = scans.get(name, 0) + n
    return sorted(name for name, n in scans.items() if n > 1)


SORT_KEYS = {"deals": ["closedate"], "contacts": ["createdate"], "engagements": ["activity_type"]}
TABLES = ["deals", "contacts", "companies", "engagements", "owners", "stages", "associations"]


def materialize(t: CrmTables, root: str, names: list[str] | None = None) -> CrmTables:
    """Write the named conformed tables under ``root`` once; return a bundle reading them.

    Jobs that run many metrics over the same tables (the reports) use this so
    the conforming shuffle runs once; the written Parquet keeps column pruning
    and filter pushdown for every later scan, and cuts the lineage.  Tables
    not named are read as ``t`` reads them, once they are asked for; by default all are written, in
    the layout ``CrmTables.from_typed(spark, root)`` reads later.
    """
    from revloom.sources.sinks import write_table

    out = CrmTables(t.spark, t.path, typed=t.typed, fmt=t.fmt)
    names = TABLES if names is None else names
    out.__dict__.update({name: t.__dict__[name] for name in TABLES if name in t.__dict__})
    for name in names:
        out.__dict__[name] = write_table(getattr(t, name), f"{root}/{name}", sort_by=SORT_KEYS.get(name))
    return out
