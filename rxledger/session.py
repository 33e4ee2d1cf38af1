"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that must write (warehouse tables, quarantine tables, checkpoints) write
below the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh folder of its own under the system
temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rxledger") -> SparkSession:
    """A local session configured like the cluster defaults this library expects."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set one only for a local session lacking it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="rxledger-")
        sc.setCheckpointDir(_LOCAL_DIRS[key])
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/rxledger/{purpose}/{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Writes ``df`` as Parquet to a fresh folder below the shared folder and reads it back.

    Cuts the lineage of a DataFrame that many later steps read, so they scan
    stored rows instead of recomputing it, and a lost executor only costs the
    re-read of stored files.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_all(frames: dict, purpose: str, parallel: int = 6) -> dict:
    """``materialize`` for several independent DataFrames, submitted as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
        futures = {name: pool.submit(materialize, df, f"{purpose}/{name}") for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}
