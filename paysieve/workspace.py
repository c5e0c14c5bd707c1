"""What jobs need from the cluster: shared storage, scratch tables, concurrent actions and this package's code."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from paysieve.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LIBRARY_ARCHIVE = "paysieve-library.zip"
MAX_CONCURRENT_ACTIONS = 5
ROWS_PER_BUSY_CORE = 100_000

_SETUP_LOCK = threading.RLock()
# One list of tables for each open ``scratch`` block, the innermost last.
_SCRATCH_TABLES: ContextVar[tuple[list[str], ...]] = ContextVar(
    "scratch_tables", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure that checkpoints can use it.

    Only a single-machine session falls back on a temporary folder: on a cluster, such a folder would
    vanish with its executor.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    with _SETUP_LOCK:
        if context.getCheckpointDir() is None:
            if not configured and not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="paysieve-"))
    return configured or context.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Name an unused folder on shared storage."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Compute a small table once and keep it on shared storage. Large ones are ``stored``, which can release them."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove every ``scratch_folder`` that is made inside this block when the block ends, however it ends."""
    own_tables: list[str] = []
    token = _SCRATCH_TABLES.set((*_SCRATCH_TABLES.get(), own_tables))
    try:
        yield
    finally:
        _SCRATCH_TABLES.reset(token)
        for path in own_tables:
            files.delete_owned_folder(spark, path)


def new_scratch_path(spark: SparkSession, purpose: str, is_result: bool = False) -> str:
    """Name an unused folder on shared storage for intermediate data.

    It lasts until the innermost ``scratch`` block ends or, if it holds that block's result, until the next one does.
    Outside any block it stays.
    """
    path = new_shared_path(spark, f"{'result' if is_result else 'scratch'}-{purpose}")
    blocks = _SCRATCH_TABLES.get()[: -1 if is_result else None]
    if blocks:
        blocks[-1].append(path)
    return path


def stored(
    df: DataFrame, purpose: str, is_result: bool = False, rows_per_file: int = 0
) -> DataFrame:
    """Compute ``df`` once into a ``scratch_folder``, where it outlives any executor, and read on from there.

    The shuffle files that led to it are released at once.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose, is_result)
    with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def leaves_only_its_result[Job: Callable[..., DataFrame]](job: Job) -> Job:
    """Make a job store the table that it returns, and then remove all its other scratch tables."""

    @wraps(job)
    def run(spark: SparkSession, *arguments: object, **options: object) -> DataFrame:
        with scratch(spark):
            return stored(
                job(spark, *arguments, **options), job.__name__, is_result=True
            )

    return run


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting a value for the length of the block, unless the session has been given one of its own."""
    with _SETUP_LOCK:
        was_unset = spark.conf.get(name, None) is None
        if was_unset:
            spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """The number of tasks that this session spreads a shuffle over."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Deal a small table out to all cores before heavy work on each row. A large one has enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    row_count = df.count() if row_count is None else row_count
    return df.repartition(cores) if row_count < cores * ROWS_PER_BUSY_CORE else df


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions side by side, in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        running = [_submit(pool, spark, action) for action in actions]
    return [action.result() for action in running]


def run_as_completed[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> Iterator[T]:
    """Like ``run_together``, but yield each result when it is ready. If one fails, those not yet begun never are."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        for action in as_completed(
            [_submit(pool, spark, action) for action in actions]
        ):
            yield action.result()
    finally:
        pool.shutdown(cancel_futures=True)


def _submit[T](
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], T]
) -> Future[T]:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors, present and future, without installing it there."""
    package = Path(__file__).parent
    came_as_archive = not package.is_dir()
    with _SETUP_LOCK:
        if came_as_archive or any(
            path.endswith(LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        path = f"{new_shared_path(spark, 'library')}/{LIBRARY_ARCHIVE}"
        files.write_bytes(spark, path, _zip_package(package))
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _zip_package(package: Path) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return content.getvalue()
