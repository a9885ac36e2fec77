"""Makes this package importable where Spark runs Python functions.

Python functions are sent to executors by the name of their module, so that a worker imports each
module once and keeps what it has built, such as a tokenizer, for all its tasks. Executors need no
copy of the package of their own: it is sent along as an archive, once for each application.
"""

from __future__ import annotations

import zipfile
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).parent

_archives: dict[str, TemporaryDirectory] = {}


def share_package(spark: SparkSession) -> None:
    """Sends the package to the application's executors, unless that was done before.

    Has to be called before the first Python function of a query is defined. Spark serves the
    archive from the driver, so it stays there until the process ends.
    """
    context = spark.sparkContext
    if context.applicationId in _archives:
        return
    folder = TemporaryDirectory(prefix=f"{PACKAGE.name}-")
    path = Path(folder.name) / f"{PACKAGE.name}.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(PACKAGE.parent))
    context.addPyFile(str(path))
    _archives[context.applicationId] = folder
