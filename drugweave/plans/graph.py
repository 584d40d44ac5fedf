"""Mention graph constraints, and the jobs that validate, repair, export and import a stored graph.

A published link goes from a journal to a document. A mention link goes from a drug to a document or a journal.
A stored link is *well-formed* if it is one of these, and *valid* if it is also the first such link for its node pair.
The jobs write only valid links. Links from saved tables are validated on every read.

The data is skewed: a few journals and drugs are the source of a large share of links, and a link may have any number
of duplicates. Duplicates are therefore reduced map-side before the first shuffle, and adaptive query execution splits
the skewed partitions in subsequent joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    lower,
    min_by,
    rtrim,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

from drugweave import model
from drugweave.functions.columns import MIDNIGHT_UTC, WHITE_SPACE
from drugweave.operators.matching import tag_drugs
from drugweave.operators.skew import join_totals, with_row_number
from drugweave.sources.folders import Manifest, ensure_checkpoint_dir, make_scratch_path
from drugweave.sources.graphs import StoredGraph, read_graph

# Fields of each node type in addition to `id` and `type`. These are also its JSON keys.
NODE_FIELDS = {
    model.PUBLICATION_NODE: ("title", "date", "base_id"),
    model.TRIAL_NODE: ("title", "date", "base_id"),
    model.JOURNAL_NODE: ("name",),
    model.DRUG_NODE: ("name", "atccode"),
}
OPTIONAL_FIELDS = ("date", "base_id")

JSON_NODE_SCHEMA = "id bigint, type int, name string, atccode string, title string, date string, base_id string"
JSON_LINK_SCHEMA = f"id string, type int, node_a struct<{JSON_NODE_SCHEMA}>, node_b struct<{JSON_NODE_SCHEMA}>, date string"


def link_violation_reason(
    link_type: Column, src_type: Column, dst_type: Column
) -> Column:
    """Return the first constraint a link violates, or null if it is well-formed. A missing endpoint has a null type."""
    is_mention = link_type == model.MENTION_LINK
    is_allowed_dst = dst_type.isin(model.DOCUMENT_NODES) | (
        is_mention & (dst_type == model.JOURNAL_NODE)
    )
    return (
        when(
            link_type.isNull()
            | ~link_type.isin(model.PUBLISHED_LINK, model.MENTION_LINK),
            "unknown_type",
        )
        .when(src_type.isNull() | dst_type.isNull(), "missing_node")
        .when(
            src_type != when(is_mention, model.DRUG_NODE).otherwise(model.JOURNAL_NODE),
            "bad_node_a",
        )
        .when(~is_allowed_dst, "bad_node_b")
    )


def mention_type(link_type: Column, dst_type: Column) -> Column:
    """Classify a mention link by its destination node type. Return null for other links."""
    return (
        when(link_type != model.MENTION_LINK, None)
        .when(dst_type == model.PUBLICATION_NODE, model.PUBLICATION)
        .when(dst_type == model.TRIAL_NODE, model.TRIAL)
        .when(dst_type == model.JOURNAL_NODE, model.JOURNAL)
    )


def with_link_violations(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `reason` column with each link's constraint violation, or null if it is well-formed.

    The types of high-degree source nodes are broadcast, so their links stay spread across partitions.
    """
    src_nodes = nodes.select(
        col("id").alias("node_a_id"), col("type").alias("start_type")
    )
    dst_nodes = nodes.select(
        col("id").alias("node_b_id"), col("type").alias("end_type")
    )
    src_nodes = (
        links.groupBy("node_a_id")
        .agg(count("*").alias("n_started"))
        .join(src_nodes, "node_a_id")
    )
    typed_links = join_totals(
        links.join(dst_nodes, "node_b_id", "left"),
        src_nodes,
        ["node_a_id"],
        "n_started",
        keep_unmatched=True,
    )
    reason = link_violation_reason(col("type"), col("start_type"), col("end_type"))
    return typed_links.select(*links.columns, reason.alias("reason"))


def assert_valid_links(
    nodes: DataFrame, links: DataFrame, *extra_reasons: Column
) -> None:
    """Raise `TypeError` for the first link that is malformed or has a non-null value in any of `extra_reasons`."""
    violation = struct(
        "link_no",
        "node_a_id",
        "node_b_id",
        coalesce("reason", *extra_reasons).alias("reason"),
    )
    (first_violation,) = (
        with_link_violations(nodes, links)
        .agg(F.min(when(violation.reason.isNotNull(), violation)))
        .first()
    )
    if first_violation:
        raise TypeError(
            f"Link {first_violation.node_a_id}_{first_violation.node_b_id} is illegal: {first_violation.reason}"
        )


def are_links_validated(links: DataFrame) -> bool:
    """Return whether the schema of `links` marks them as already validated.

    The destination type column is only added when links are validated or derived, and it is preserved on write.
    """
    return set(links.columns) >= set(model.VALID_LINK_COLUMNS)


def sound_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the first well-formed link per node pair, as `VALID_LINK_COLUMNS`. Validated links are only projected.

    Only one link type is allowed for a given node pair, so links can be deduplicated by type before validation.
    A published link always takes its document's date, regardless of the stored value.
    """
    if are_links_validated(links):
        return links.select(model.VALID_LINK_COLUMNS)
    src_nodes = nodes.filter(
        col("type").isin(model.JOURNAL_NODE, model.DRUG_NODE)
    ).select(col("id").alias("node_a_id"), col("type").alias("node_a_type"))
    dst_nodes = nodes.select(
        col("id").alias("node_b_id"),
        col("type").alias("node_b_type"),
        col("date").alias("node_b_date"),
    )
    return (
        links.groupBy("node_a_id", "node_b_id", "type")
        .agg(F.min("link_no").alias("link_no"), min_by("date", "link_no").alias("date"))
        .join(src_nodes, "node_a_id")
        .join(dst_nodes, "node_b_id")
        .filter(
            link_violation_reason(
                col("type"), col("node_a_type"), col("node_b_type")
            ).isNull()
        )
        .withColumns(
            {
                "id": concat_ws("_", "node_a_id", "node_b_id"),
                "mention_type": mention_type(col("type"), col("node_b_type")),
                "date": when(
                    col("type") == model.PUBLISHED_LINK, col("node_b_date")
                ).otherwise(col("date")),
            }
        )
        .select(model.VALID_LINK_COLUMNS)
    )


def build_undirected_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Build the edge list for the network jobs: both directions of every valid link, as `src` and `dst`."""
    directions = array(
        struct(col("node_a_id").alias("src"), col("node_b_id").alias("dst")),
        struct(col("node_b_id").alias("src"), col("node_a_id").alias("dst")),
    )
    return sound_links(nodes, links).select(inline(directions))


def get_drug_journal_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `drug_id, drug, journal_id, journal` for each valid link from a drug to a journal.

    Validated links of this kind are stored in their own partition. For a saved table, filtering on the journal id
    range at least lets Parquet skip row groups that contain only links to documents.
    """
    journals = nodes.filter(col("type") == model.JOURNAL_NODE).select(
        col("id").alias("journal_id"), col("name").alias("journal")
    )
    drugs = nodes.filter(col("type") == model.DRUG_NODE).select(
        col("id").alias("drug_id"), col("name").alias("drug")
    )
    endpoint_cols = col("node_a_id").alias("drug_id"), col("node_b_id").alias(
        "journal_id"
    )
    mentions = links.filter(col("type") == model.MENTION_LINK)
    if are_links_validated(links):
        pairs = mentions.filter(col("mention_type") == model.JOURNAL).select(
            *endpoint_cols
        )
    else:
        min_id, max_id = journals.agg(F.min("journal_id"), F.max("journal_id")).first()
        pairs = (
            mentions.filter(col("node_b_id").between(min_id, max_id))
            .select(*endpoint_cols)
            .distinct()
        )
    return (
        pairs.join(journals, "journal_id")
        .join(drugs, "drug_id")
        .select("drug_id", "drug", "journal_id", "journal")
    )


def derive_document_mentions(drugs: DataFrame, documents: DataFrame) -> DataFrame:
    """Link each drug node to each document node whose title contains its name, using the document's date."""
    return (
        tag_drugs(documents.select("id", "type", "title", "date"), drugs, keys=["id"])
        .select(
            col("id").alias("node_b_id"),
            col("type").alias("node_b_type"),
            "date",
            explode("drugs").alias("name"),
        )
        .join(drugs.select("name", col("id").alias("node_a_id")), "name")
        .select(
            lit(model.MENTION_LINK).alias("type"),
            "node_a_id",
            "node_b_id",
            "node_b_type",
            "date",
        )
    )


def derive_journal_mentions(
    document_mentions: DataFrame, published_links: DataFrame
) -> DataFrame:
    """Link each drug to each journal that mentions it, with the date and id of the lowest-id mentioning document."""
    journals = published_links.select("node_b_id", col("node_a_id").alias("journal_id"))
    return (
        document_mentions.join(journals, "node_b_id")
        .groupBy("node_a_id", "journal_id")
        .agg(
            min_by("date", "node_b_id").alias("date"),
            F.min("node_b_id").alias("first_document_id"),
        )
        .withColumnRenamed("journal_id", "node_b_id")
        .withColumns(
            {"type": lit(model.MENTION_LINK), "node_b_type": lit(model.JOURNAL_NODE)}
        )
    )


def number_links(
    document_links: DataFrame, journal_links: DataFrame, start: int = 0
) -> DataFrame:
    """Assign `link_no` to derived links in build order and return them as `VALID_LINK_COLUMNS`.

    Published links come first, ordered by document. Document mentions follow, then journal mentions, both ordered by
    drug and (first) document.
    """
    sort_keys = [
        col("type") + (col("node_b_type") == model.JOURNAL_NODE).cast("int"),
        when(col("type") == model.MENTION_LINK, col("node_a_id")),
        coalesce("first_document_id", "node_b_id"),
        "node_a_id",
        "node_b_id",
    ]
    return (
        with_row_number(
            document_links.unionByName(journal_links, allowMissingColumns=True),
            sort_keys,
            "link_no",
            start,
        )
        .withColumn("id", concat_ws("_", "node_a_id", "node_b_id"))
        .withColumn("mention_type", mention_type(col("type"), col("node_b_type")))
        .select(model.VALID_LINK_COLUMNS)
    )


def validate_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per node violation: unknown type, missing or unexpected field, or duplicate of an earlier node.

    Drug names must also be lowercase and trimmed, or they could not match a cleaned title. The graph is not modified.
    """
    nodes = StoredGraph(spark, folder).nodes
    node_type = col("type")
    is_known_type = node_type.isin(list(NODE_FIELDS))

    checks = [when(~is_known_type, "unknown_type")]
    has_unexpected_field = lit(False)
    for field in nodes.drop("id", "type").columns:
        is_allowed_field = node_type.isin(
            [type_code for type_code, fields in NODE_FIELDS.items() if field in fields]
        )
        has_unexpected_field |= ~is_allowed_field & col(field).isNotNull()
        if field not in OPTIONAL_FIELDS:
            checks.append(when(is_allowed_field & col(field).isNull(), f"no_{field}"))
    has_unnormalized_name = (node_type == model.DRUG_NODE) & (
        col("name") != btrim(lower("name"), lit(WHITE_SPACE))
    )
    checks += [
        when(is_known_type & has_unexpected_field, "foreign_field"),
        when(has_unnormalized_name, "unclean_name"),
    ]
    violations = nodes.select(
        "id", "type", explode(array_compact(array(*checks))).alias("reason")
    )

    # Compare names and titles by hash to avoid shuffling the text.
    label = when(node_type.isin(model.DOCUMENT_NODES), col("title")).when(
        is_known_type, col("name")
    )
    hashed_nodes = nodes.filter(label.isNotNull()).select(
        "id", "type", unhex(sha2(label, 256)).alias("digest")
    )
    duplicate_keys = (
        hashed_nodes.groupBy("type", "digest")
        .agg(F.min("id").alias("first_id"), count("*").alias("n_nodes"))
        .filter(col("n_nodes") > 1)
    )
    duplicates = (
        join_totals(hashed_nodes, duplicate_keys, ["type", "digest"], "n_nodes")
        .filter(col("id") != col("first_id"))
        .select("id", "type", lit("repeated").alias("reason"), "first_id")
    )
    return duplicates.unionByName(violations, allowMissingColumns=True)


def validate_links(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return every stored link that is malformed or duplicates an earlier one, with the reason.

    The full link records are written to `faulty_links` under `output`, and their counts by reason to `report`.
    """
    ensure_checkpoint_dir(spark)
    output = output or make_scratch_path(spark, "validation")
    nodes, links = read_graph(spark, folder)

    checked_links = with_link_violations(nodes, links).checkpoint()
    well_formed_links = checked_links.filter(col("reason").isNull())
    duplicate_keys = (
        well_formed_links.groupBy("node_a_id", "node_b_id")
        .agg(F.min("link_no").alias("kept_link_no"), count("*").alias("n_links"))
        .filter(col("n_links") > 1)
        .select(
            col("node_a_id").alias("start_id"),
            col("node_b_id").alias("end_id"),
            "kept_link_no",
        )
    )
    join_condition = col("node_a_id").eqNullSafe(col("start_id")) & col(
        "node_b_id"
    ).eqNullSafe(col("end_id"))
    duplicates = (
        well_formed_links.join(duplicate_keys, join_condition)
        .filter(col("link_no") != col("kept_link_no"))
        .select(*links.columns, lit("repeated").alias("reason"), "kept_link_no")
    )
    malformed_links = checked_links.filter(col("reason").isNotNull())
    duplicates.unionByName(malformed_links, allowMissingColumns=True).write.parquet(
        f"{output}/faulty_links"
    )

    invalid_links = spark.read.schema(duplicates.schema).parquet(
        f"{output}/faulty_links"
    )
    invalid_links.groupBy("reason").agg(count("*").alias("n_links")).write.json(
        f"{output}/report"
    )
    return invalid_links.select("link_no", "reason", "kept_link_no")


def load_saved_links(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a stored graph's well-formed links, deduplicated, with their ids, mention types and dates."""
    output = output or make_scratch_path(spark, "sound-links")
    nodes, links = read_graph(spark, folder)

    sound_links(nodes, links).select(model.LINK_COLUMNS).write.parquet(output)
    return spark.read.parquet(output)


def audit_saved_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mentions of a stored graph that are missing, unsupported by any title, or incorrectly dated.

    The expected mentions are recomputed from the graph's own drug names, titles and published links.
    """
    ensure_checkpoint_dir(spark)
    nodes, links = read_graph(spark, folder)
    drugs = nodes.filter(col("type") == model.DRUG_NODE)
    documents = nodes.filter(col("type").isin(model.DOCUMENT_NODES))

    valid_links = (
        sound_links(nodes, links)
        .select("type", "node_a_id", "node_b_id", "date")
        .checkpoint()
    )
    document_mentions = derive_document_mentions(drugs, documents).checkpoint()
    journal_mentions = derive_journal_mentions(
        document_mentions, valid_links.filter(col("type") == model.PUBLISHED_LINK)
    )

    expected = document_mentions.unionByName(
        journal_mentions, allowMissingColumns=True
    ).select(
        "node_a_id",
        "node_b_id",
        lit(True).alias("is_expected"),
        col("date").alias("expected_date"),
    )
    stored = valid_links.filter(col("type") == model.MENTION_LINK).select(
        "node_a_id",
        "node_b_id",
        lit(True).alias("is_stored"),
        col("date").alias("stored_date"),
    )
    finding = (
        when(col("is_stored").isNull(), "missing")
        .when(col("is_expected").isNull(), "unsupported")
        .when(~col("expected_date").eqNullSafe(col("stored_date")), "wrong_date")
    )
    return (
        expected.join(stored, ["node_a_id", "node_b_id"], "full")
        .select(
            "node_a_id",
            "node_b_id",
            finding.alias("finding"),
            "expected_date",
            "stored_date",
        )
        .filter(col("finding").isNotNull())
    )


def repair_saved_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a copy of a graph that passes both validation and audit, and return its links.

    The copy has the same nodes, the valid published links, and exactly the mentions derived from them.
    """
    ensure_checkpoint_dir(spark)
    target = StoredGraph(spark, output or make_scratch_path(spark, "graph"))
    nodes, links = read_graph(spark, folder)
    drugs = nodes.filter(col("type") == model.DRUG_NODE)
    documents = nodes.filter(col("type").isin(model.DOCUMENT_NODES))

    document_mentions = derive_document_mentions(drugs, documents).checkpoint()
    published_links = sound_links(
        nodes, links.filter(col("type") == model.PUBLISHED_LINK)
    )
    published_links = published_links.select(document_mentions.columns).checkpoint()
    repaired_links = number_links(
        published_links.unionByName(document_mentions),
        derive_journal_mentions(document_mentions, published_links),
    )

    n_nodes, next_id = nodes.agg(count("*"), coalesce(F.max("id") + 1, lit(0))).first()
    target.write_nodes(nodes, n_nodes)
    target.write_links(repaired_links)
    id_state = Manifest(spark, folder).facts.get("id_state", next_id)
    target.manifest.commit(id_state=id_state, first_unlinked_id=None, made_from=None)
    return target.links.select(model.LINK_COLUMNS)


def write_nested_graph(
    spark: SparkSession, location: str, manifest: Manifest
) -> DataFrame:
    """Write the JSON tables of an export without committing them, and return the links as read back.

    Each node type has different keys, which a single struct column cannot represent. Nodes are therefore serialized
    separately, and their JSON is embedded in the links that reference them.
    """
    graph = StoredGraph(spark, location)
    nodes = graph.nodes

    json_options = {"ignoreNullFields": "false"}
    iso_date = concat(col("date").cast("string"), lit(MIDNIGHT_UTC))
    json_by_type = [
        when(
            col("type") == node_type,
            to_json(struct("id", "type", *fields), json_options),
        )
        for node_type, fields in NODE_FIELDS.items()
    ]
    node_json = coalesce(*json_by_type, to_json(struct("id", "type")))
    nodes.withColumn("date", iso_date).select(node_json).write.text(
        manifest.new_folder("json_nodes")
    )

    # Destination nodes hold the long strings, so join them last, unless bucketing lets them go first without a shuffle.
    endpoints = [
        ("node_a", nodes.filter(~col("type").isin(model.DOCUMENT_NODES))),
        ("node_b", graph.end_nodes),
    ]
    links = sound_links(nodes, graph.links_by_end)
    for endpoint, endpoint_nodes in (
        reversed(endpoints) if graph.is_laid_out else endpoints
    ):
        serialized_nodes = endpoint_nodes.withColumn("date", iso_date).select(
            col("id").alias(f"{endpoint}_id"), node_json.alias(endpoint)
        )
        links = links.join(serialized_nodes, f"{endpoint}_id")
    json_prefix = rtrim(
        to_json(struct("link_no", "id", "type", iso_date.alias("date")), json_options),
        lit("}"),
    )
    link_json = concat(
        json_prefix, lit(',"node_a":'), "node_a", lit(',"node_b":'), "node_b", lit("}")
    )
    links.select(link_json).write.text(manifest.new_folder("json_links"))
    manifest.facts["id_state"] = nodes.agg(coalesce(F.max("id") + 1, lit(0))).first()[0]
    return spark.read.json(
        manifest.folders["json_links"],
        f"link_no bigint, {JSON_LINK_SCHEMA}",
        mode="FAILFAST",
        lineSep="\n",
    )


def export_nested_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export a graph as JSON Lines with both nodes embedded in each link, and return the links as read back.

    Any previous export in `output` is replaced, and the flat table derived from it is removed from the manifest.
    """
    manifest = Manifest(spark, output or make_scratch_path(spark, "export"))
    nested_links = write_nested_graph(spark, folder, manifest)
    manifest.folders.pop("flat_mentions", None)
    manifest.commit()
    return nested_links


def flatten_nested_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export a graph as nested JSON, then flatten the exported mention links into the `flat_mentions` table.

    The export and the flat table replace their previous versions in `output` in a single commit.
    """
    manifest = Manifest(spark, output or make_scratch_path(spark, "export"))
    nested_links = write_nested_graph(spark, folder, manifest)

    flat_mentions = nested_links.filter(col("type") == model.MENTION_LINK).select(
        "id",
        mention_type(col("type"), col("node_b.type")).alias("mention_type"),
        substring_index("date", "T", 1).cast("date").alias("date"),
        *(
            col(f"node_a.{field}").alias(f"node_a_{field}")
            for field in ("id", "name", "atccode")
        ),
        *(
            col(f"node_b.{field}").alias(f"node_b_{field}")
            for field in ("id", "type", "name", "title")
        ),
        substring_index("node_b.date", "T", 1).cast("date").alias("node_b_date"),
        col("node_b.base_id").alias("node_b_base_id"),
    )
    flat_mentions.write.parquet(manifest.new_folder("flat_mentions"))
    manifest.commit()
    return spark.read.parquet(*manifest.folders["flat_mentions"])
