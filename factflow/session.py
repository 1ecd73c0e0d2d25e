"""Where jobs keep the tables they write between steps.

Jobs that write intermediate tables or need to cut lineage use the shared
folder the cluster names in ``spark.checkpoint.dir``. When a session has no
such setting, as in local tests, a folder under the session's warehouse
directory is registered as the checkpoint directory instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_NAME = "_factflow_work"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/{_FALLBACK_NAME}"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, unique across runs."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_by_value(*modules) -> None:
    """Send the code of ``modules`` with the Python tasks that use it.

    Python functions run by Spark tasks (``mapInPandas`` and the like) are
    normally pickled by reference, so executors must be able to import the
    module they come from. Registering a module here pickles its functions
    by value instead, so jobs run on executors where this library is not
    installed.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
