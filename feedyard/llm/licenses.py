"""License scans by diagonal voting.

Every run of three words in a text is looked up among the runs of the license templates.  A hit votes
for the diagonal ``text position - template position``: words copied in order vote for one diagonal,
and a few inserted or missing words move the votes to a neighbouring one.  Neighbouring diagonals are
merged to a span, and a span counts when it covers enough of its template within a plausible length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.columns import ascii_lower
from feedyard.sources.tables import read_table

RUN = 3  # words looked up together; no template may be shorter
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license by themselves: every place where all their words stand in a row counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Openings of license notices, found also when some words differ.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation",
    "gpl-3": "licensed under the gnu general public license version 3",
    "cc-by": "this work is licensed under a creative commons attribution license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted",
}


def _template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row per run of words of each template; the run at -1 is the mark that every text carries once."""
    rows = [(-1, "", True, 1, -1, None)]
    templates = [(p, label, True) for p, label in phrases.items()] + [(p, label, False) for label, p in notices.items()]
    for number, (phrase, label, exact) in enumerate(templates):
        words = phrase.split()
        if len(words) < RUN:
            raise ValueError(f"a license template needs {RUN} words or more: {phrase!r}")
        rows += [
            (number, label, exact, len(words) - RUN + 1, at, " ".join(words[at : at + RUN]))
            for at in range(len(words) - RUN + 1)
        ]
    schema = "template int, label string, exact boolean, runs int, at int, run string"
    return spark.createDataFrame(rows, schema).withColumn("key", F.when(F.col("at") < 0, 0).otherwise(F.xxhash64(*[F.split("run", " ")[i] for i in range(RUN)])))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    coverage: float = 0.7,
    shift: int = 3,
) -> DataFrame:
    """Find license phrases and notices in every text: one row per row of ``docs``.

    ``phrases`` maps a phrase to its label and must stand word for word; ``notices`` maps a label to a
    notice of which a span must hold the share ``coverage`` of all runs, with diagonals at most ``shift``
    words apart.  Both are lower-case words separated by spaces.

    Returns the id, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (smallest
    and largest start of such a place, else null), ``base_labels``, ``labels`` (comma-joined, sorted),
    ``score`` (1 for a phrase, else the best coverage of any notice, 0 for none) and ``spans`` (label,
    first and last word, coverage).  Null and empty texts have no words.  Repeated rows give equal rows.
    """
    templates = _template_runs(docs.sparkSession, phrases, notices)
    text = ascii_lower(F.col(text_col))
    words = F.array_remove(F.split(text, SEPARATORS), "")
    # Runs are made and looked up in one generated loop: no array leaves the task that reads the text.
    runs = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), words.alias("words"))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select("*", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - RUN, F.lit(-1)))).alias("pos"))
    )
    word = [F.get("words", F.col("pos") + i) for i in range(RUN)]
    key = F.when(F.col("pos") < 0, 0).otherwise(F.xxhash64(*word))
    same = F.when(F.col("at") < 0, F.col("pos") < 0).otherwise(F.concat_ws(" ", *word) == F.col("run"))
    hits = runs.join(F.broadcast(templates), (key == F.col("key")) & same)
    # A diagonal of an identical repeated row gets its votes once per copy; the mark counts the copies.
    document = ["id", "content", "n_words"]
    template = ["template", "label", "exact", "runs"]
    diagonals = hits.groupBy(*document, *template, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("pos").alias("first"), (F.max("pos") + RUN - 1).alias("last")
    )
    # A phrase has to stand on one diagonal; the diagonals of a notice may drift.
    order = Window.partitionBy(*document, *template).orderBy("diagonal")
    jump = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(order) > shift)
    spans = (
        diagonals.withColumn("span", F.sum(jump.cast("int")).over(order))
        .groupBy(*document, *template, "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    copies = F.max(F.when(F.col("template") < 0, F.col("votes")))
    found = (
        spans.groupBy(*document)
        .agg(
            copies.alias("copies"),
            F.collect_list(F.when(F.col("template") >= 0, F.struct(*template, "votes", "first", "last"))).alias("spans"),
        )
        .withColumn(
            "spans",
            F.transform(
                "spans",
                lambda s: F.struct(
                    s["label"].alias("label"),
                    s["exact"].alias("exact"),
                    s["first"].cast("bigint").alias("first_word"),
                    s["last"].cast("bigint").alias("last_word"),
                    F.least(F.lit(1.0), s["votes"] / F.col("copies") / s["runs"]).alias("coverage"),
                    (s["last"] - s["first"] + 1 <= 2 * (s["runs"] + RUN - 1)).alias("compact"),
                ),
            ),
        )
    )
    base = F.filter("spans", lambda s: s["exact"] & (s["coverage"] >= 1))
    sure = F.filter("spans", lambda s: F.when(s["exact"], s["coverage"] >= 1).otherwise((s["coverage"] >= coverage) & s["compact"]))
    near = F.filter("spans", lambda s: ~s["exact"] & s["compact"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform("base", lambda s: s["first_word"])
    return (
        found.withColumns({"base": base, "sure": sure, "near": near})
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.size("base").cast("bigint").alias("n_base"),
            F.array_min(starts).alias("first_word"),
            F.array_max(starts).alias("last_word"),
            joined("base").alias("base_labels"),
            joined("sure").alias("labels"),
            F.when(F.size("base") > 0, 1.0)
            .otherwise(F.coalesce(F.array_max(F.transform("near", lambda s: s["coverage"])), F.lit(0.0)))
            .alias("score"),
            F.transform("sure", lambda s: s.dropFields("exact", "compact")).alias("spans"),
            F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"),
        )
        .drop("copy")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, root, "documents"))
