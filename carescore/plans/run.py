"""A scoring run that writes its stages and can be resumed after a stop.

Each stage is written as a Parquet table under the run folder and read
back before the next stage starts, which cuts the lineage: a lost executor
or a restarted driver only repeats the stage in progress.  Stages are
VersionedTables tagged with the run's generation: a fresh run starts a new
generation, a resumed run continues the latest one, and a stage counts as
complete once a version of it is committed in that generation.  A stage
stopped mid-write has no committed version and is written again from
scratch, and a resumed run never reads a stage left by an earlier run, so
no table the run reads holds rows twice, partially, or from another run;
nothing is deleted.

A generation is tagged with what it was computed from: the settings, the
active weights and the path, size and time of every input file.  A run over
changed inputs or with other settings therefore starts a generation of its
own instead of returning old scores.  Filters on a source are not part of the
tag: a run over other rows of the same files is started with fresh=True.

The run's own weights table lives beside the stages.  Other weights than its
active ones retire those, which stay as inactive rows.  A weights table at a
given weights_path is maintained elsewhere and read as it is.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.operators import scoring
from carescore.plans.scoring_plan import ScoringPlan
from carescore.plans.tables import CommitLog, VersionedTable, new_token, read_if_present
from carescore.sources import Sources

# Stages in the order a run writes them; the last two are the run's outputs.  The collapse
# ends the work on the raw sources; it is written as one row per care category, with its payer
# groups.  The category scores feed both the office-visit score and the detail table, so both
# are written rather than recomputed.
RUN_STAGES = (
    "pillar_collapse",
    "category_composite_scores",
    "composite_score_detail",
    "provider_composite_scores",
)
# The plan attribute each stage replaces once written.
STAGE_ATTRIBUTES = {
    "pillar_collapse": "category_pillars",
    "category_composite_scores": "category_scores",
    "composite_score_detail": "detail",
    "provider_composite_scores": "published",
}


@contextmanager
def provider_copartitioning(spark: SparkSession) -> Iterator[None]:
    """Let joins and aggregates keyed by (providerid, ...) share one providerid partitioning.

    Every key of the scoring run starts with providerid.  With
    `spark.sql.requireAllClusterKeysForCoPartition` off, Spark keeps the
    roster partitioned by providerid through the cost, experience and
    provider joins, the collapse and the dedups, and only the reduced
    pillar tables are shuffled onto it.  A provider's rows are bounded by
    its specialties, categories and payer groups, so the coarser key adds
    no skew.  The session's own setting is restored afterwards.
    """
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class RunStopped(Exception):
    """Raised when a run is asked to stop after a given stage."""


class ScoringRun:
    """Scoring run whose stages and weights table live under `root`.

    fresh=True starts a new generation, recomputing every stage and replacing
    a previous run's tables for readers; fresh=False resumes the latest
    generation, keeping every stage it already committed.  category_pillars is
    the written pillar collapse of a run over the same sources that differs in
    weights only; this run then starts from it and reads no pillar source.
    """

    def __init__(
        self,
        sources: Sources,
        root: str,
        config: ScoringConfig = DEFAULT_CONFIG,
        fresh: bool = False,
        weights_path: str | None = None,
        load_date: dt.date | None = None,
        category_pillars: DataFrame | None = None,
    ) -> None:
        self.sources = sources
        self.root = root.rstrip("/")
        self.config = config
        self.fresh = fresh
        self.own_weights = weights_path is None
        self.weights_path = weights_path or f"{self.root}/level_weights"
        self.load_date = load_date
        self.category_pillars = category_pillars
        self.spark = sources.physicians.sparkSession
        # After run(): the plan whose written stages read from this run's tables.
        self.plan: ScoringPlan | None = None
        self._generations = CommitLog(self.spark, f"{self.root}/_generations")
        self._generation: str | None = None

    def stage_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def weights_table(self) -> DataFrame:
        """The weights table, with the weights of config as its active rows unless it is maintained elsewhere."""
        table = VersionedTable(self.spark, self.weights_path)
        existing = table.read()
        wanted = scoring.weights_frame(self.spark, self.config, self.load_date)
        if existing is None:
            return table.write(wanted.coalesce(1))
        if not self.own_weights or self._active(existing) == {w.as_row() for w in self.config.weights}:
            return existing
        retired = existing.withColumn("activeflag", F.lit(False))
        return table.write(retired.unionByName(wanted).coalesce(1))

    @staticmethod
    def _active(weights: DataFrame) -> set[tuple]:
        return set(map(tuple, weights.where("activeflag").drop("activeflag", "date").collect()))

    def _computed_from(self) -> str:
        """A digest of the settings, the active weights and the input files."""
        # Spark lists the source folders; only tables that didn't come from load_sources are asked for their files.
        others = [table for name, table in self.sources.tables.items() if name not in self.sources.paths]
        paths = sorted({*self.sources.paths.values(), *(file for table in others for file in table.inputFiles())})
        inputs = None
        if paths:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
            listed = files.select("path", "modificationTime", "length")
            inputs = listed.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
        weights = None if self.own_weights else sorted(self._active(self.weights_table()))
        return hashlib.sha256(repr((self.config, weights, inputs)).encode()).hexdigest()

    @property
    def generation(self) -> str:
        """The generation this run writes: the latest computed from the same, or a new one when fresh or without one."""
        if self._generation is None:
            computed_from = self._computed_from()
            latest = None if self.fresh else self._generations.latest(computed_from)
            if latest is None:
                latest = new_token()
                self._generations.append(latest, computed_from)
            self._generation = latest
        return self._generation

    def committed_stages(self) -> dict[str, str]:
        """Latest committed version of each stage in this run's generation, read in one job."""
        pattern = f"{self.root}/{{{','.join(RUN_STAGES)}}}/_commits"
        logs = read_if_present(self.spark, pattern)
        if logs is None:
            return {}
        stage = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/_commits/", 1)
        rows = (
            logs.where(F.col("tag") == self.generation)
            .groupBy(stage.alias("stage"))
            .agg(F.max("version").alias("version"))
            .collect()
        )
        return {r["stage"]: r["version"] for r in rows}

    def _stage(self, name: str, build: Callable[[], DataFrame], committed: dict[str, str]) -> DataFrame:
        table = VersionedTable(self.spark, self.stage_path(name))
        if name in committed:
            return table.read_version(committed[name])
        return table.write(build(), self.generation)

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run (or finish) every stage; returns the published table as written.

        stop_after names a stage after which the run stops by raising
        RunStopped, leaving the later stages for a resumed run.
        """
        if stop_after is not None and stop_after not in RUN_STAGES:
            raise ValueError(f"unknown stage {stop_after}; stages are {RUN_STAGES}")
        plan = ScoringPlan(self.sources, self.config, weights_table=self.weights_table())
        self.plan = plan
        result = None
        committed = self.committed_stages()
        with provider_copartitioning(self.spark):
            for name in RUN_STAGES:
                attribute = STAGE_ATTRIBUTES[name]
                if name == "pillar_collapse" and self.category_pillars is not None:
                    result = self.category_pillars
                else:
                    result = self._stage(name, lambda: getattr(plan, attribute), committed)
                # Later stages read the written table, not the lineage that built it.
                setattr(plan, attribute, result)
                if name == stop_after:
                    raise RunStopped(name)
        return result

    def _finished(self, name: str) -> DataFrame | None:
        """A stage's table of the latest generation that committed all stages."""
        logs = read_if_present(self.spark, f"{self.stage_path(RUN_STAGES[-1])}/_commits")
        if logs is None:
            return None
        # The published table is committed last, so its generations are the finished ones.
        generation = self._generation if self._generation and not logs.where(F.col("tag") == self._generation).isEmpty() else None
        generation = generation or logs.agg(F.max("tag")).first()[0]
        return VersionedTable(self.spark, self.stage_path(name)).read(generation)

    def detail(self) -> DataFrame | None:
        """The detail table of this run, or of the latest finished one while this hasn't finished."""
        return self._finished("composite_score_detail")

    def published(self) -> DataFrame | None:
        """The published table of the same run as detail()."""
        return self._finished("provider_composite_scores")

    def export(self, folder: str) -> None:
        """Copy the detail and published tables of the latest finished run into a new folder of plain Parquet.

        The folder holds nothing else, so any reader can open its
        composite_score_detail and provider_composite_scores by path, also
        after this application ends.  An existing copy is an error, not replaced.
        """
        tables = {"composite_score_detail": self.detail(), "provider_composite_scores": self.published()}
        if any(table is None for table in tables.values()):
            raise ValueError(f"no finished run under {self.root}")
        for name, table in tables.items():
            table.write.parquet(f"{folder.rstrip('/')}/{name}")

    def publish(self, database: str = "default") -> None:
        """Name the detail and published tables of this folder's latest finished run in the catalog.

        The views composite_score_detail and provider_composite_scores look
        up the latest finished run whenever they are read.  Both change
        together, with the single commit that finishes a run, and a stopped
        run changes neither.  They are plain SQL over Parquet folders, so
        reading them takes nothing but Spark and the catalog.  They last as
        long as the catalog does: without a metastore, until the application
        ends, which is why export() exists.
        """
        finished = f"SELECT max(tag) FROM parquet.`{self.stage_path(RUN_STAGES[-1])}/_commits`"
        for name in RUN_STAGES[-2:]:
            path = self.stage_path(name)
            columns = ", ".join(c for c in self.spark.read.parquet(path).columns if c != "version")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM parquet.`{path}` WHERE version = "
                f"(SELECT max(version) FROM parquet.`{path}/_commits` WHERE tag = ({finished}))"
            )
