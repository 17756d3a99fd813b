"""Raw landed files: unparsed lines and nested JSON read from hourly folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedyard.functions.feed import classify_lines
from feedyard.schema import MESSAGE_TYPE
from feedyard.sources.tables import scan_json, scan_lines
from tests.test_feed import HAND_LINES


def _land_text(scratch):
    root = os.path.join(scratch, "landing-text")
    halves = {"2026/04/01/00": HAND_LINES[:4], "2026/04/01/01": HAND_LINES[4:]}
    for hour, lines in halves.items():
        folder = os.path.join(root, hour)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "feed-a-1.json"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return f"{root}/*/*/*/*/*.json"


def test_lines_from_hour_folders_classify_like_the_table(spark, scratch):
    lines = scan_lines(spark, _land_text(scratch))
    reasons = sorted((r.value, r.reason or "valid") for r in classify_lines(lines).collect())
    want = ["valid"] * 4 + ["missing_id", "malformed", "blank", "malformed"]
    assert sorted(zip(HAND_LINES, want)) == reasons


def test_nested_json_with_fixed_schema(spark, scratch):
    messages = scan_json(spark, _land_text(scratch), MESSAGE_TYPE)
    with_id = messages.where(F.col("id").isNotNull())
    # The JSON reader skips the blank line; the cut-off line keeps its id, which is
    # why the feed jobs validate lines with the strict classifier instead.
    assert sorted(r.id for r in with_id.collect()) == ["a", "a", "b", "c", "d"]
    assert with_id.where("id = 'b'").select("group.category.name").first()[0] == "outdoors/adventure"
