"""Reader options for taking the same records from Kafka instead of an archive.

Spark's Kafka source yields the row shape every operator here expects, so a
deployment swaps only the reader.  The connector jar is not bundled with Spark;
these builders only assemble options and are unit-tested as such.
"""

from __future__ import annotations

import json


def starting_offsets_json(starts: list[tuple]) -> str:
    """``startingOffsets`` for (topic, partition, offset) rows: {"topic": {"0": 42}}."""
    out: dict = {}
    for t, p, o in starts:
        out.setdefault(t, {})[str(int(p))] = int(o)
    return json.dumps(out, sort_keys=True)


def assign_json(starts: list[tuple]) -> str:
    """``assign`` for the listed partitions: {"topic": [0, 1]}."""
    out: dict = {}
    for t, p, _o in starts:
        out.setdefault(t, []).append(int(p))
    return json.dumps({t: sorted(ps) for t, ps in out.items()}, sort_keys=True)


def stream_options(bootstrap: str, starts: list[tuple], max_offsets_per_trigger: int | None = None) -> dict:
    """Options for ``readStream.format("kafka")`` reading exactly the given partitions from the given offsets."""
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "assign": assign_json(starts),
        "startingOffsets": starting_offsets_json(starts),
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def range_read_options(bootstrap: str, ranges: list[tuple]) -> dict:
    """Options for a batch ``read.format("kafka")`` covering each partition's outer bounds of the ranges.

    The exact ranges are then cut with ``functions.ranges.join_records_to_ranges``.
    """
    lo: dict = {}
    hi: dict = {}
    for t, p, a, b in ranges:
        k = (t, int(p))
        lo[k] = min(lo.get(k, a), a)
        hi[k] = max(hi.get(k, b), b)
    return {
        "kafka.bootstrap.servers": bootstrap,
        "assign": assign_json([(t, p, 0) for t, p in lo]),
        "startingOffsets": starting_offsets_json([(t, p, o) for (t, p), o in lo.items()]),
        "endingOffsets": starting_offsets_json([(t, p, o) for (t, p), o in hi.items()]),
    }
