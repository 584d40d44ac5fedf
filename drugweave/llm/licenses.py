"""Detect license names and notices in documents using n-gram matching with diagonal voting.

Each document's word n-grams are hashed and joined to the template n-grams. A match at document word d and template
word t votes for diagonal d - t, the offset at which the template would start. Inserted or deleted words shift the rest
of a notice to a nearby diagonal, so nearby diagonals are merged into bands. Each band with enough votes is a candidate
match, which is then verified against the actual words.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from drugweave.llm.texts import document_key, split_words, slice_texts, hash_word_ngrams
from drugweave.operators.skew import MAX_BROADCAST_ROWS
from drugweave.sources.folders import ensure_checkpoint_dir

NGRAM_WORDS = 3

# Maximum gap between diagonals of the same notice, i.e. how many words may be inserted at a single position.
MAX_DRIFT = 4


class LicenseTemplate(NamedTuple):
    """A phrase that identifies a license. A `min_coverage` of 1 requires all of its words to appear consecutively."""

    label: str
    text: str
    min_coverage: float = 1.0


# Phrases whose occurrences are counted by `license_scan`.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)

# Names of other common licenses and distinctive sentences from their standard notices.
NOTICES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("apache-2", "Apache License 2.0"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nc-nd", "CC BY-NC-ND"),
    LicenseTemplate("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    LicenseTemplate("cc-by-nc-sa", "CC BY-NC-SA"),
    LicenseTemplate("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2.0"),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        0.9,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        0.8,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.8,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.8,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        0.8,
    ),
    LicenseTemplate("mit", "The MIT License"),
    LicenseTemplate("mit", "MIT License Copyright"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        0.9,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.8,
    ),
)

# License tags used in source file headers, with identifiers from the SPDX license list.
SPDX_TAGS = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {identifier}")
    for identifier, label in {
        "AGPL-3.0": "agpl-3",
        "Apache-2.0": "apache-2",
        "CC0-1.0": "cc0",
        "GPL-2.0": "gpl-2",
        "GPL-3.0": "gpl-3",
        "ISC": "isc",
        "LGPL": "lgpl",
        "MIT": "mit",
        "MPL-2.0": "mpl-2",
        "Unlicense": "unlicense",
    }.items()
)

TEMPLATES = BASE_PHRASES + NOTICES + SPDX_TAGS

MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "coverage": pa.float64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE)})


def compute_lcs_length(template_tokens: list[bytes], span_tokens: list[bytes]) -> int:
    """Return the longest common subsequence length (bit-parallel Allison-Dix, one bit per template token)."""
    position_masks = {}
    for position, token in enumerate(template_tokens):
        position_masks[token] = position_masks.get(token, 0) | 1 << position
    lcs_bits = 0
    for token in span_tokens:
        candidate_bits = lcs_bits | position_masks.get(token, 0)
        lcs_bits = candidate_bits & ~(candidate_bits - (lcs_bits << 1 | 1))
    return lcs_bits.bit_count()


def find_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and `matches`, the verified template matches sorted by position.

    A match holds the template index and label, the word range (zero-based, end-exclusive) and `coverage`, the fraction
    of the template's words found in order within that range. Matching ignores case and punctuation.

    Null and empty texts have no words and no matches. Each row's result comes from its own text, even if ids are null
    or duplicated. Other columns are ignored. Raises `ValueError` if a template has fewer than `ngram_size` words.
    """
    spark = documents_df.sparkSession
    ensure_checkpoint_dir(spark)
    documents_df = documents_df.select(
        "doc_id", document_key().alias("document"), "text"
    )

    words = split_words(
        pa.array([template.text for template in templates], pa.string())
    )
    template_tokens = [
        words.spelling[start:end].to_pylist() for start, end in pairwise(words.bounds)
    ]
    if (
        any(len(tokens) < ngram_size for tokens in template_tokens)
        or len(words.spelling) > MAX_BROADCAST_ROWS
    ):
        raise ValueError(
            f"Each template needs {ngram_size} words, and all may have {MAX_BROADCAST_ROWS} together."
        )
    hashes, bounds = hash_word_ngrams(words, ngram_size)
    rows = []
    for index, (template, tokens) in enumerate(zip(templates, template_tokens)):
        ngrams = hashes[bounds[index] : bounds[index + 1]].view(np.int64).tolist()
        # A missing or altered word loses at most one vote for each n-gram that contains it.
        max_missing = floor((1 - template.min_coverage) * len(tokens) + 1e-9)
        min_votes, drift = max(len(ngrams) - ngram_size * max_missing, 1), (
            max_drift if max_missing else 0
        )
        rows += [
            (ngram, index, offset, min_votes, drift)
            for offset, ngram in enumerate(ngrams)
        ]
    template_ngrams_df = spark.createDataFrame(
        rows, "gram bigint, template int, offset int, min_votes int, drift int"
    )

    @arrow_udf("array<bigint>")
    def hash_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts):
                ngrams, ngram_bounds = hash_word_ngrams(
                    split_words(texts[chunk]), ngram_size
                )
                yield pa.ListArray.from_arrays(ngram_bounds, ngrams.view(np.int64))

    diagonals_df = (
        documents_df.select("document", hash_ngrams("text").alias("grams"))
        .select("document", posexplode_outer("grams").alias("word", "gram"))
        .join(broadcast(template_ngrams_df), "gram")
        .groupBy(
            "document",
            "template",
            "min_votes",
            "drift",
            (col("word") - col("offset")).alias("diagonal"),
        )
        .agg(
            collect_set("offset").alias("voters"),
            F.min("word").alias("first"),
            F.max("word").alias("last"),
        )
    )
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    bands_df = (
        diagonals_df.withColumn(
            "is_far", col("diagonal") - lag("diagonal").over(window) > col("drift")
        )
        .withColumn("band", count_if("is_far").over(window))
        .groupBy("document", "template", "min_votes", "band")
        .agg(
            size(array_distinct(flatten(collect_list("voters")))).alias("n_votes"),
            F.min("first").alias("first_word"),
            (F.max("last") + ngram_size).alias("end_word"),
        )
        .where(col("n_votes") >= col("min_votes"))
        .checkpoint()
    )
    span = struct("first_word", "template", "end_word")
    candidates_df = bands_df.groupBy("document").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    if bands_df.count() <= MAX_BROADCAST_ROWS:
        candidates_df = broadcast(candidates_df)

    def verify_spans(doc_tokens: pa.Array, spans: list[dict]) -> Iterator[dict]:
        for span in spans:
            template = templates[span["template"]]
            tokens = template_tokens[span["template"]]
            span_tokens = doc_tokens[span["first_word"] : span["end_word"]].to_pylist()
            coverage = compute_lcs_length(tokens, span_tokens) / len(tokens)
            if coverage >= template.min_coverage:
                yield span | {"label": template.label, "coverage": coverage}

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, candidate_spans in batches:
            for chunk in slice_texts(texts):
                chunk_tokens, word_bounds, _, _ = split_words(texts[chunk])
                results = [
                    {
                        "n_words": end - start,
                        "matches": (
                            list(verify_spans(chunk_tokens[start:end], spans))
                            if spans
                            else []
                        ),
                    }
                    for (start, end), spans in zip(
                        pairwise(word_bounds.tolist()),
                        candidate_spans[chunk].to_pylist(),
                    )
                ]
                yield pa.array(results, SCAN_RESULT_TYPE)

    scanned_df = documents_df.join(candidates_df, "document", "left").withColumn(
        "scan", scan_texts("text", "spans")
    )
    return scanned_df.select("doc_id", "scan.n_words", "scan.matches")


def read_templates(templates_df: DataFrame) -> tuple[LicenseTemplate, ...]:
    """Collect sorted, deduplicated templates from rows with a `label`, a `text` and an optional `min_coverage`."""
    templates_df = (
        templates_df.to(
            StructType.fromDDL("label string, text string, min_coverage double")
        )
        .fillna(1.0)
        .dropna()
    )
    # `find_licenses` has a stricter size limit, so this one only avoids collecting a huge table passed by mistake.
    return tuple(
        sorted(
            LicenseTemplate(*row)
            for row in templates_df.distinct().limit(MAX_BROADCAST_ROWS + 1).collect()
        )
    )


def license_scan(
    spark: SparkSession, input_dir: str, custom_templates_df: DataFrame | None = None
) -> DataFrame:
    """Return each document's license labels, plus the count and first and last start offsets of base phrase matches.

    `score` is the highest coverage of any match, or 0 if there is none. `custom_templates_df` adds user-defined
    templates to the built-in ones.
    """
    documents_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    templates = (
        TEMPLATES
        if custom_templates_df is None
        else TEMPLATES + read_templates(custom_templates_df)
    )
    return find_licenses(documents_df, templates).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.first_word).alias("first_word"),
        array_max(base_matches.first_word).alias("last_word"),
        concat_ws(",", sort_array(array_distinct(base_matches.label))).alias(
            "base_labels"
        ),
        concat_ws(",", sort_array(array_distinct("matches.label"))).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )
