import pandas as pd
from pyspark.sql import functions as F

from marketlens.workers import share_package


def test_workers_import_the_package_once_and_keep_what_it_holds(spark):
    """Each task counts itself in the imported package; a count above one shows that a worker keeps it."""
    share_package(spark)

    def count(batches):
        import marketlens

        marketlens.tasks_seen = getattr(marketlens, "tasks_seen", 0) + 1
        for _ in batches:
            pass
        yield pd.DataFrame({"seen": [marketlens.tasks_seen], "file": [marketlens.__file__]})

    rows = spark.range(0, 64, 1, 64).mapInPandas(count, "seen int, file string").agg(F.max("seen"), F.count("file")).first()
    assert rows[0] > 1 and rows[1] == 64


def test_the_package_is_sent_once_for_an_application(spark):
    share_package(spark)
    files = spark.sparkContext._python_includes.count("marketlens.zip")
    share_package(spark)
    assert files == 1 == spark.sparkContext._python_includes.count("marketlens.zip")
