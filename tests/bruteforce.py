"""Verdicts and current versions of small tables, by file."""

from __future__ import annotations

from helixlake.operators.validation import validate_uploads
from helixlake.sources.tables import seq_files


def verdicts(spark, folder, judge=validate_uploads) -> dict:
    """(valid, stage, message, read_count) by file_id; test_validation pins the rules behind them."""
    return {r.file_id: (r.valid, r.stage, r.message, r.read_count) for r in judge(seq_files(spark, folder)).collect()}


def sample_part(path: str):
    parts = path.split("/")
    return parts[2] if len(parts) >= 3 else None


def current_rows(rows):
    """The current version of each (bucket, path): latest modified, ties to the larger file_id."""
    best = {}
    for r in rows:
        k = (r["bucket"], r["path"])
        if k not in best or (r["modified"], r["file_id"]) > (best[k]["modified"], best[k]["file_id"]):
            best[k] = r
    return list(best.values())
