"""License texts and phrases in documents, found by voting on diagonals.

Every run of three words of every document is joined to the places where it
stands in a template.  A copy of a template gives votes on one diagonal, the
difference of the two places; words left out or put in move the rest of the
copy to a diagonal close by.  Neighbouring diagonals are merged to spans, and
a span counts when the votes cover enough of the template's words.  Phrases
are templates that must be whole.

Templates are the usual notices and, cut into short passages, the whole
license texts in the folder ``licenses``, so any part of a license is found.
Passages that licenses with different labels share tell none of them.
"""

from __future__ import annotations

import functools
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.stored import Stored
from marquee.llm.words import LETTERS, gram_hashes, text_batches, word_hashes
from marquee.sources.tables import read_table

#: Phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening or notice texts of common licenses, as their publishers word them, with the label of each.
TEXTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation": "agpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "licensed under the GNU General Public License, version 3": "gpl",
}

#: Labels of the files with whole license texts.
FILES = {"apache-2": "apache-2", "bsd": "bsd", "gpl-2": "gpl", "gpl-3": "gpl", "isc": "isc", "lgpl-2.1": "lgpl", "lgpl-3": "lgpl", "mit": "mit", "mpl-2": "mpl-2"}
#: Words of a passage of them.
PASSAGE = 24

#: Words of a run.
RUN = 3
#: Diagonals this close belong to one copy.
DRIFT = 8
#: Share of a text template's words that a span must hold.
COVERAGE = 0.6


def _runs(texts: pa.Array):
    hashes, first = word_hashes(texts, LETTERS)
    for a, b in zip(first[:-1], first[1:]):
        yield int(b - a), gram_hashes(hashes[a:b], RUN).view(np.int64)


@functools.cache
def license_texts() -> dict[str, str]:
    """``TEXTS`` and the telling passages of the whole license texts, with their labels."""
    whole = {name: (resources.files("marquee.llm") / "licenses" / f"{name}.txt").read_text("utf-8").split() for name in FILES}
    runs = lambda words: next(_runs(pa.array([" ".join(words)])))
    held = {name: set(runs(words)[1].tolist()) for name, words in whole.items()}
    found = {}
    for name, words in whole.items():
        others = [held[other] for other in FILES if FILES[other] != FILES[name]]
        for k in (*range(0, len(words) - PASSAGE, PASSAGE), len(words) - PASSAGE):
            length, own = runs(words[k : k + PASSAGE])
            shared = [{place + n for place, run in enumerate(own.tolist()) if run in other for n in range(RUN)} for other in others]
            if length >= PASSAGE // 2 and all(len(places) < COVERAGE * length for places in shared):
                found[" ".join(words[k : k + PASSAGE])] = FILES[name]
    return found | TEXTS


def _templates(spark: SparkSession, phrases: dict[str, str], texts: dict[str, str]) -> DataFrame:
    """One row for every run of every template."""
    rows = []
    for k, (text, label) in enumerate([*phrases.items(), *texts.items()]):
        [(words, runs)] = _runs(pa.array([text]))
        if words < RUN:
            raise ValueError(f"a template needs {RUN} words: {text}")
        rows += [(run, k, label, k < len(phrases), words, place) for place, run in enumerate(runs.tolist())]
    return spark.createDataFrame(rows, "run long, template int, label string, phrase boolean, length int, place int")


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, texts: dict[str, str] = TEXTS, drift: int = DRIFT,
                  coverage: float = COVERAGE) -> tuple[DataFrame, DataFrame]:
    """The documents' word counts, and one row per span that holds a template.

    Words are letters and digits with A-Z lower-cased.  Span columns:
    ``row``, ``doc_id``, ``template``, ``label``, ``phrase``, ``first_word``
    and ``last_word`` (places from 0) and ``covered``, the share of the
    template's words found.  ``row`` numbers the documents, so those with the
    same id or none are judged each by its own text.  Of text spans that
    mostly overlap, the one with the most words found stays.  Null and empty
    texts have no words and no spans.
    """

    def runs_of(batches):
        for batch in text_batches(batches):
            counts, runs = zip(*_runs(batch.column(1))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int32()), pa.array(runs, pa.list_(pa.int64())), batch.column(2)], ["doc_id", "n_words", "runs", "row"])

    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    words = docs.mapInArrow(runs_of, "doc_id long, n_words int, runs array<long>, row long")
    # One entry more than there are runs: it meets no template and keeps the document's word count.
    places = words.select("row", "doc_id", "n_words", F.posexplode(F.array_append("runs", F.lit(None).cast("long"))).alias("at", "run"))
    # The templates came as arguments, a few runs each, so they fit every task and the documents' runs stay where they are.
    votes = places.join(F.broadcast(_templates(spark, phrases, texts)), "run", "left").where("run IS NULL OR template IS NOT NULL")
    # Stored, so that every text is read once; few runs stand in a template.
    votes = Stored(spark, "license-votes")(votes.drop("run"), "votes")
    words, votes = votes.where("template IS NULL").select("row", "doc_id", "n_words"), votes.where("template IS NOT NULL")
    template = ["row", "doc_id", "template", "label", "phrase", "length"]
    diagonals = votes.withColumn("diagonal", F.col("at") - F.col("place")).groupBy(*template, "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("begin"), F.max("at").alias("end"))

    whole = diagonals.where(F.col("phrase") & (F.size("places") == F.col("length") - RUN + 1)).withColumn("covered", F.lit(1.0))
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > drift, F.lit(True))
    merged = diagonals.where(~F.col("phrase")).withColumn("starts", starts.cast("int")).withColumn("copy", F.sum("starts").over(near))
    merged = merged.groupBy(*template, "copy").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.min("begin").alias("begin"), F.max("end").alias("end"))
    covering = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + RUN - 1))))
    merged = merged.withColumn("covered", F.size(covering) / F.col("length")).where(F.col("covered") >= coverage)
    # A span goes if one that holds more of its template lies over most of it.
    found = F.struct(F.size(covering).alias("words"), "covered", (-F.col("template")).alias("order"))
    merged = merged.withColumn("found", found)
    over = merged.select(F.col("row").alias("over_row"), F.col("begin").alias("over_begin"), F.col("end").alias("over_end"), F.col("found").alias("over_found"))
    shared = F.least("end", "over_end") - F.greatest("begin", "over_begin") + RUN
    merged = merged.join(over, (F.col("row") == F.col("over_row")) & (F.col("over_found") > F.col("found")) & (2 * shared > F.col("end") - F.col("begin") + RUN), "left_anti")
    columns = ["row", "doc_id", "template", "label", "phrase", F.col("begin").alias("first_word"), (F.col("end") + RUN - 1).alias("last_word"), "covered"]
    return words, whole.select(*columns).union(merged.select(*columns))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its phrase places and its labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places where a phrase stands; ``labels`` adds those of license texts.
    ``score`` is the largest share of a template that was found.
    """
    words, spans = license_spans(docs, texts=license_texts())
    base = F.when(F.col("phrase"), F.col("first_word"))
    found = spans.groupBy("row").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"), F.max("covered").alias("score"))
    joined = lambda c: F.coalesce(F.array_join(F.sort_array(c), ","), F.lit("")).alias(c)
    return words.join(found, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def run_license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and texts in all documents."""
    return license_report(read_table(spark, folder, "documents"))
