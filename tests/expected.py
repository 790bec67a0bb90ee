"""Brute-force expectations computed outside Spark from the raw tables."""

from __future__ import annotations

from tests.compare import duck


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def starts(tables_dir: str, group_id: str) -> dict:
    """Resolved start per partition of the group's topics, by the start rule."""
    from pathlib import Path

    sql = (Path(__file__).resolve().parent.parent / "tidemark" / "plans" / "sql" / "resolve_start_offsets.sql").read_text()
    con = duck(tables_dir)
    rows = con.execute(f"select topic, \"partition\", start_offset from ({sql}) s where group_id = ?", [group_id]).fetchall()
    return {(t, p): s for t, p, s in rows}


def records_from(tables_dir: str, start: dict) -> list[tuple]:
    """Distinct records at or above their partition's start: (topic, partition, offset, key, value) as text."""
    con = duck(tables_dir)
    rows = con.sql('select distinct topic, "partition", "offset", "key", value from log_records').fetchall()
    out = [(t, p, o, text(k), text(v)) for t, p, o, k, v in rows if (t, p) in start and o >= start[(t, p)]]
    return sorted(out, key=repr)
