"""Registry of all jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from smelthouse.analytics import jobs as analytics
from smelthouse.incremental import jobs as incremental
from smelthouse.landing import jobs as landing
from smelthouse.models import jobs as models
from smelthouse.plans import jobs as loads
from smelthouse.quality import jobs as quality
from smelthouse.storage.warehouse import Warehouse

# Each public function in these modules is a job that takes a SparkSession and a data directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (loads, quality, landing, incremental, analytics, models)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def run_job(
    name: str, warehouse: Warehouse, data_dir: str, run_date: date
) -> DataFrame:
    """Run the named job, writing any output tables to ``warehouse``."""
    job = JOBS[name]
    options = {"warehouse": warehouse, "run_date": run_date}
    supported_keys = options.keys() & inspect.signature(job).parameters.keys()
    return job(
        warehouse.spark, data_dir, **{key: options[key] for key in supported_keys}
    )
