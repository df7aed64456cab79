"""Reports that follow their tables: after games were added, corrected or removed, only those are read again.

A store holds the sums that the reports are made of (see :mod:`kibitz.operators.increments`).  Each
update adds a version: what must be added to the sums of earlier versions.  Nothing is overwritten, and a
version counts once it is noted in ``<store>/versions``, so a stop midway leaves the reports as they were.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from kibitz.operators import increments as inc
from kibitz.schemas import KEY
from kibitz.session import stored

Tables = tuple[DataFrame, DataFrame]

CHANGES = ("corpus_id string, report string, item string, opening_name string, change string, "
           "old_amount long, new_amount long, document string")


def _versions(spark: SparkSession, store: str) -> list[str]:
    # One short row per update.
    return [r.version for r in spark.read.schema("version string").parquet(f"{store}/versions").collect()]


def _stored_rows(spark: SparkSession, store: str, name: str, schema: StructType, versions: list[str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{store}/{name}/{v}" for v in versions))


def _stored_sums(spark: SparkSession, store: str, name: str, schema: StructType, versions: list[str]) -> DataFrame:
    keys = [f.name for f in schema if f.dataType == StringType()]
    return inc.added_up(_stored_rows(spark, store, name, schema, versions), keys,
                        [f.name for f in schema if f.name not in keys])


def read_report(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Report ``name`` (openings, endgames, positions or tricky) as the last update left it."""
    return inc.report_rows(name, _stored_sums(spark, store, name, inc.REPORTS[name].schema, _versions(spark, store)))


def create_reports(spark: SparkSession, store: str, games: DataFrame, plies: DataFrame) -> DataFrame:
    """Store the reports of two tables in the new folder ``store``; returns all documents as added.

    They are made from the stored sums when they are read, and not stored a second time.
    """
    return _add_version(spark, store, (games, plies), None, [])


def update_reports(spark: SparkSession, store: str, earlier: Tables, games: DataFrame, plies: DataFrame) -> DataFrame:
    """Bring the reports of ``store`` up to date with ``games`` and ``plies``; returns the documents that changed
    (see :func:`kibitz.operators.increments.changed_documents`).

    ``earlier`` are the games and plies that the store was last made from: of the changed games, it takes
    away what they added then.  Finding these games reads each new row once, for its hash; the reports
    then read no other game.  The same tables once more change nothing.
    """
    return _add_version(spark, store, (games, plies), earlier, _versions(spark, store))


def _add_version(spark: SparkSession, store: str, tables: Tables, earlier: Tables | None,
                 versions: list[str]) -> DataFrame:
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{store}/{name}/{version}")
        return spark.read.schema(frame.schema).parquet(f"{store}/{name}/{version}")

    known = _stored_sums(spark, store, "games", inc.GAME_SUMS, versions)
    changed = kept(inc.difference(inc.game_fingerprints(*tables), known, KEY, inc.FINGERPRINT), "games")

    def only_changed(pair: Tables) -> Tables:
        # Every report reads them, so they are picked once.
        return tuple(stored(inc.rows_of_games(table, changed)) for table in pair)

    if earlier is not None:
        tables, earlier = only_changed(tables), only_changed(earlier)
        before = known.join(changed, KEY, "left_semi")
        if not inc.difference(inc.game_fingerprints(*earlier), before, KEY, inc.FINGERPRINT).isEmpty():
            raise ValueError(f"the earlier tables are not those that {store} was last made from")
    documents = None
    for name, report in inc.REPORTS.items():
        delta = inc.report_sums(name, *tables)
        if earlier is not None:
            delta = inc.difference(delta, inc.report_sums(name, *earlier), report.keys, report.measures)
        delta = kept(delta, name)
        found = inc.changed_documents(name, _stored_rows(spark, store, name, report.schema, versions), delta)
        documents = found if documents is None else documents.unionByName(found)
    if earlier is not None:
        documents.write.parquet(f"{store}/changes/{version}")
        documents = spark.read.schema(CHANGES).parquet(f"{store}/changes/{version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode(
        "append" if versions else "error").parquet(f"{store}/versions")
    return documents
