"""Replace files of a partitioned table, a day at a time, so that readers see a day as it
was or as it will be.

New files are written to ``_staged/dt=<day>``, where no reader looks. A small file named
``_replaces``, written last, switches readers over to them: it lists what they stand for.
Only then is the old data deleted and the new moved into the day's folder. If that stops
half way, readers go on seeing the new files, and the next ``settle`` ends it. What others
add to the day meanwhile is not in the list and stays.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.files import children, delete_path, exists, list_partitions, move, read_text, write_text

STAGED, REPLACES = "_staged", "_replaces"
DAYS_AT_ONCE = 8


@dataclass(frozen=True)
class Pending:
    """A day that was switched over but whose new files are not all in its folder yet."""

    day: str
    gone: frozenset[str]
    staged: list[str]

    def current(self, names: list[str]) -> list[str]:
        """Those names in the day's own folder that still count."""
        return [n for n in names if n not in self.gone and n not in self.staged]


def pending(spark: SparkSession, path: str) -> list[Pending]:
    staged = f"{path}/{STAGED}"
    days = list_partitions(spark, staged, "dt") if exists(spark, staged) else []
    return [
        Pending(day, frozenset(read_text(spark, f"{staged}/dt={day}/{REPLACES}").split("\n")), children(spark, f"{staged}/dt={day}"))
        for day in days
        if exists(spark, f"{staged}/dt={day}/{REPLACES}")
    ]


def settle(spark: SparkSession, path: str) -> None:
    """End what an interrupted replacement left: days that were switched over are moved
    into place, others are dropped."""

    def place(day: Pending) -> None:
        folder, staged = f"{path}/dt={day.day}", f"{path}/{STAGED}/dt={day.day}"
        held = children(spark, folder)
        if not day.current(held):
            delete_path(spark, folder)
            if day.staged:
                move(spark, staged, folder)
                delete_path(spark, f"{folder}/{REPLACES}")
            return
        for name in held:
            if name in day.gone:
                delete_path(spark, f"{folder}/{name}")
        for name in day.staged:
            delete_path(spark, f"{folder}/{name}")
            move(spark, f"{staged}/{name}", f"{folder}/{name}")
        delete_path(spark, staged)

    # A day can hold thousands of old files, and they are deleted one by one.
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(place, pending(spark, path)))
    delete_path(spark, f"{path}/{STAGED}")


def replace(spark: SparkSession, path: str, rows: DataFrame, partitions: list[str], old: dict[str, list[str]]) -> None:
    """Put ``rows``, partitioned by ``dt`` and more, in place of the ``old`` files or folders
    of each day. Call ``settle`` before reading what ``rows`` are made from."""
    staged = f"{path}/{STAGED}"
    rows.write.partitionBy(*partitions).parquet(staged)
    for day, names in old.items():
        new = children(spark, f"{staged}/dt={day}")
        write_text(spark, f"{staged}/dt={day}/{REPLACES}", "\n".join(n for n in names if n not in new))
    settle(spark, path)
