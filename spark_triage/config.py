"""Defaults shared by the jobs and a few session helpers.

Every default below is also a keyword argument of the function that uses it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spike rule: both thresholds are strict.
ERROR_RATE_THRESHOLD = 0.20
ERROR_COUNT_THRESHOLD = 5
ERROR_STATUS = 500

WINDOW = "30 seconds"
WATERMARK_DELAY = "1 minute"
TRIGGER_INTERVAL = "30 seconds"

EVIDENCE_LIMIT = 10
CHUNK_SIZE = 1000
CHUNK_OVERLAP = 100
RETRIEVED_CHUNKS = 2
METRICS_LOOKBACK = "10 minutes"
LATEST_ALERTS = 5

TOPIC = "storefront.logs"
ALERT_KEY_PREFIX = "storefront:"
BATCH_ALERT_KEY_PREFIX = "storefront-batch:"
KNOWLEDGE_BASE_COLLECTION = "incident_runbooks"

# Template of the model prompt; {error_logs} and {context} are the two slots.
PROMPT_TEMPLATE = (
    "Error logs:\n{error_logs}\n\nRunbook context:\n{context}\n\n"
    "In at most four sentences, state what is happening, the probable cause and the next step."
)


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; dates and labels are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_own_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it.  A local session without
    the setting gets a temporary folder, one for each application; a cluster
    session without it is an error, because executors cannot see a
    machine-local folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    found = context._jsc.sc().getCheckpointDir()
    if not root and found.isDefined():
        root = _own_roots.get(context.applicationId, found.get())
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = _own_roots[context.applicationId] = tempfile.mkdtemp(prefix="spark-triage-")
    if not found.isDefined():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where lost executors don't matter."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/spark-triage/{name}-{uuid.uuid4().hex[:12]}"


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept in the shared folder, with a number of its own for each row in column ``name``.

    Stored as Parquet, so that later steps read only the columns they need.
    """
    folder = run_folder(df.sparkSession, "numbered")
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def table_path(tables_dir: str, name: str) -> str:
    """Path of input table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers.

    Operators that run Python on the executors (chunking, caller models,
    vector blocks) call this.  On a cluster the package is expected to be
    installed on the executors (or passed with ``--py-files``), and nothing
    is done.  When the shared folder is a local path, as in local mode, the
    package is zipped there once per application and added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{shared_root(spark)}/spark-triage/code-{app}"
    if target.startswith("file:"):
        target = target[len("file:") :].replace("///", "/")
    if "://" in target:
        _shipped.add(app)
        return
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "spark_triage.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(app)
