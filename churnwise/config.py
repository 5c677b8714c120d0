"""Default dates and parameters of the retention jobs, and where jobs keep their outputs.

The dates follow the project's history window: features use lines up to the
cutoff, and a customer counts as retained when buying inside the label window.
All of them are zone-less timestamps, so the session time zone never matters.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Feature cutoff and churn-label window (inclusive bounds, midnights).
CUTOFF = dt.datetime(2011, 9, 30, 0, 0, 0)
LABEL_START = dt.datetime(2011, 10, 1, 0, 0, 0)
LABEL_END = dt.datetime(2011, 12, 31, 0, 0, 0)

# When customers are scored for the current call list: the end of the live feed.
TODAY = dt.datetime(2011, 12, 24, 0, 0, 0)

# As-of date of the warehouse RFM mart's recency.
MART_AS_OF = dt.date(2011, 12, 10)

# Number of countries that keep their own group in the feature table.
TOP_COUNTRIES = 5

# Flat share of monetary value that the warehouse mart counts as at risk.
FLAT_RISK_RATE = "0.35"

# Probability above which a customer is high risk, and above which moderate.
HIGH_RISK = 0.7
MODERATE_RISK = 0.4

# Campaign economics used by the threshold sweep.
CAMPAIGN_COST = 15.0
CAMPAIGN_SUCCESS_RATE = 0.25

# Month ends at which the churn forest is tested as if it had been in use then.
BACKTEST_DATES = (dt.date(2011, 6, 30), dt.date(2011, 7, 31), dt.date(2011, 8, 31), dt.date(2011, 9, 30))

# Modelling parameters.
SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
FOREST_TREES = 200
FOREST_DEPTH = 8
LOGISTIC_C = 0.1
LOGISTIC_MAX_ITER = 1000
SMOTE_K = 5

WORKSPACE_CONF = "spark.churnwise.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store). Only a
    local-mode session without one gets a fresh temporary folder, so that tests
    and notebooks work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before "
            "running churnwise jobs on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnwise-checkpoint-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, input_dir: str) -> str:
    """Folder where jobs over ``input_dir`` write their tables and model bundles.

    ``spark.churnwise.workspace`` chooses the root; otherwise a folder inside the
    checkpoint directory is used. Each input folder gets its own subfolder, so
    jobs over different inputs never overwrite each other.
    """
    # The configured folder itself stays the same from one application to the next.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    root = spark.conf.get(WORKSPACE_CONF, None) or shared.rstrip("/") + "/churnwise"
    path = spark._jvm.org.apache.hadoop.fs.Path(input_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    key = hashlib.sha1(files.makeQualified(path).toString().encode("utf-8")).hexdigest()[:16]
    return f"{root.rstrip('/')}/{key}"


def scratch_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """A new folder for an intermediate table of one job run.

    Intermediate tables never overwrite each other, so a DataFrame read from one
    stays valid however many jobs run afterwards. They accumulate under the
    workspace's ``scratch`` folder, which can be cleared between runs.
    """
    return f"{workspace(spark, input_dir)}/scratch/{name}-{uuid.uuid4().hex[:16]}"
