"""Batch job output: tables, reports and quarantined rows, committed atomically as one version."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from boxframe import __version__
from boxframe.operators.screening import filter_accepted, filter_rejected
from boxframe.sources import editions
from boxframe.sources.files import walk_folder
from boxframe.sources.storage import qualify_path
from boxframe.workspace import scratch_folder, store


class JobOutput:
    """One version of a job's output. Writes that no later step depends on run in the background."""

    def __init__(self, spark: SparkSession, folder: str, pool: ThreadPoolExecutor):
        self.folder = folder
        self._spark = spark
        self._pool = pool
        self._writes: list[Future] = []

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        return store(df, self.path(name), partition_by, **options)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a table to ``reports/<name>`` in the background."""
        self.meanwhile(lambda: df.write.parquet(self.path(f"reports/{name}")))

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write rejected rows (those with a ``reason``) to ``quarantine/<name>`` and return the accepted rows."""
        self.meanwhile(
            lambda: filter_rejected(df).write.parquet(self.path(f"quarantine/{name}"))
        )
        return filter_accepted(df)

    def meanwhile(self, write_fn: Callable[[], object]) -> None:
        """Submit a background write that must succeed before the version is committed."""
        self._writes.append(
            self._pool.submit(inheritable_thread_target(self._spark)(write_fn))
        )

    def wait(self) -> None:
        for future in self._writes:
            future.result()


def resolve_output_root(spark: SparkSession, output: str | None) -> str:
    """Return the qualified ``output`` path, or a new scratch directory in the shared workspace if none is given."""
    return qualify_path(spark, output) if output else scratch_folder(spark, "output")


@contextmanager
def job_output(
    spark: SparkSession, output: str | None, recipe: str | None = None
) -> Iterator[JobOutput]:
    """Open a new version under ``output`` and commit it as current if the block and all its writes succeed."""
    root = resolve_output_root(spark, output)
    version, version_dir = editions.allocate_next_version(
        editions.read_latest_commit(root)
    )
    with ThreadPoolExecutor() as pool:
        out = JobOutput(spark, f"{root}/{version_dir}", pool)
        yield out
        out.wait()
    editions.commit_version(root, version, folder=version_dir, recipe=recipe)


def build_if_stale(
    spark: SparkSession,
    output: str | None,
    build: Callable[[JobOutput], None],
    sources: Sequence[str] | None,
    distributed_sources: Sequence[str] = (),
    **options: object,
) -> str:
    """Run ``build`` on a new version of ``output`` unless it is up to date, and return the current version's path.

    The output is up to date if the same job built it with the same ``options`` from the same files under
    ``sources``, compared by path, size and modification time. A rerun is then a no-op. Pass ``sources=None`` if the
    inputs cannot be listed. Sources that are also in ``distributed_sources`` are listed on the executors, which is
    much faster for many small directories.
    """
    root = resolve_output_root(spark, output)
    fingerprint = None
    if output and sources:
        listings = [
            walk_folder(spark, folder, with_times=True)
            for folder in distributed_sources
        ]
        if other_sources := [
            source for source in sources if source not in distributed_sources
        ]:
            files_df = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(other_sources)
            )
            listings.append(files_df.select("path", "length", "modificationTime"))
        input_hash = sum(
            listing_df.selectExpr("bit_xor(xxhash64(*))").first()[0] or 0
            for listing_df in listings
        )
        fingerprint = repr([__version__, build.__qualname__, input_hash, options])
    if fingerprint is None or fingerprint != (
        editions.read_latest_commit(root) or {}
    ).get("recipe"):
        with job_output(spark, root, fingerprint) as out:
            build(out)
    return get_current_output_path(spark, root)


def get_current_output_path(spark: SparkSession, output: str) -> str | None:
    """Return the path of the latest committed version at ``output``, or None if there is none."""
    root = qualify_path(spark, output)
    commit = editions.read_latest_commit(root)
    return f"{root}/{commit['folder']}" if commit else None


def resolve_input_path(spark: SparkSession, folder: str, subpath: str = "") -> str:
    """Return ``subpath`` within the current version if ``folder`` is a job output, otherwise ``folder`` itself."""
    version_path = get_current_output_path(spark, folder)
    return qualify_path(spark, f"{version_path}/{subpath}" if version_path else folder)
