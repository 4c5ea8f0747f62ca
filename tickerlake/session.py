"""Session settings and the shared folder that jobs write to.

Jobs that materialise intermediate results or write warehouse tables put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
read from the session; only a local session without one gets a private folder,
so that tests and one-machine runs work out of the box.
"""

from __future__ import annotations

import importlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: ANSI arithmetic (overflow raises instead of
# wrapping), UTC session time, adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(master: str = "local[*]", app_name: str = "tickerlake", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the operators depend on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for materialised data, from ``spark.checkpoint.dir``.

    On a local master without a configured folder, a private folder is created
    and registered as the checkpoint folder. On a cluster the setting is
    required, because a machine-local folder would not survive an executor
    loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tickerlake-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    base = shared_dir(spark)
    return join_path(base, f"{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', which is valid for local and remote file systems."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package: str = "tickerlake") -> None:
    """Make a local Python package importable on executors (``addPyFile`` of a zip).

    Needed only by operators that run Python on executors; done once per
    Spark context and package. On a cluster where the package is installed
    on every executor this is harmless.
    """
    sc = spark.sparkContext
    module = importlib.import_module(package)
    folder = os.path.dirname(os.path.abspath(module.__file__))
    key = (id(sc._jsc), folder)
    if key in _SHIPPED:
        return
    out_dir = tempfile.mkdtemp(prefix="tickerlake-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(out_dir, package), "zip", root_dir=os.path.dirname(folder), base_dir=os.path.basename(folder)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
