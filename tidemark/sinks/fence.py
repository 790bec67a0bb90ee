"""Keeps a writer that has been replaced from changing shared state.

Every change of the state first takes the next number, by creating a file of that name that
must not exist yet.  A new writer takes a number in the same way.  The old writer then
finds its next number taken and stops.  It can have one change under way at that moment, which
lands in the old versions of the tables: the new writer copies each table to a version of
its own and goes on from there, so it sees that change either whole or never, as after a crash.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.sinks import files


class FencedError(RuntimeError):
    """Another writer has taken over the state; this one must stop."""


class Fence:
    """One writer's right to change the state whose numbers are files in ``path``.

    ``first`` tells that nobody held it before; the numbers then begin above ``above``.
    """

    def __init__(self, spark: SparkSession, path: str, above: int = 0):
        self.spark = spark
        self.path = path
        self.first = not self._taken()
        while True:
            number = max(self._taken(), default=above) + 1
            # The writer before may have gone on, and cleared this number, since the look.
            if files.create_new(spark, self._file(number)) and max(self._taken()) == number:
                break
        self.epoch = self.last = number

    def _taken(self) -> list[int]:
        return [int(name) for name in files.list_names(self.spark, self.path) if name.isdigit()]

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:012d}"

    def step(self) -> int:
        """Take the next number for one change; an error if another writer has taken over."""
        before, number = self.last, self.last + 1
        if not files.create_new(self.spark, self._file(number)):
            raise FencedError(f"another consumer has taken over {self.path.rsplit('/', 1)[0]}")
        self.last = number
        # The number of a takeover stays for good: it is what stops the writer before.
        if before != self.epoch:
            files.delete_own(self.spark, self._file(before))
        return number
